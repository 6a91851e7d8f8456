WITH m AS (SELECT uz.id_zone, list_sort(list(ue.ExtID)) AS refs
           FROM users_zones uz JOIN users_ext ue ON uz.id_user = ue.id_user GROUP BY uz.id_zone)
SELECT z.ExtZoneID AS PermissionExtID, z.Name AS DisplayName, z.Description, m.refs AS AccountReferences,
       CAST(len(m.refs) AS BIGINT) AS account_count
FROM zones z JOIN m ON m.id_zone = z.id_zone
WHERE z.ExtZoneID IS NOT NULL AND z.ExtZoneID <> ''
