WITH m AS (SELECT ug.id_group, list_sort(list(ue.ExtID)) AS refs
           FROM users_groups ug JOIN users_ext ue ON ug.id_user = ue.id_user GROUP BY ug.id_group)
SELECT e.ExtID AS PermissionExtID, g.name AS DisplayName, g.Description, m.refs AS AccountReferences,
       CAST(len(m.refs) AS BIGINT) AS account_count
FROM access_groups g JOIN groups_ext e ON g.id_group = e.id_group JOIN m ON m.id_group = g.id_group
WHERE e.ExtID IS NOT NULL AND e.ExtID <> ''
