WITH p AS (SELECT DISTINCT ON (ExternalId) ExternalId, DisplayName FROM persons),
a AS (SELECT u.id_user, u.Dummy2, e.ExtID FROM users u JOIN users_ext e ON u.id_user = e.id_user)
SELECT p.ExternalId AS PersonExternalId, p.DisplayName AS PersonDisplayName, count(*) AS match_count,
       list_sort(list(a.id_user)) AS id_users, list_sort(list(a.ExtID)) AS account_ext_ids
FROM p JOIN a ON lower(p.ExternalId) = lower(a.Dummy2) AND a.Dummy2 <> '' AND p.ExternalId <> ''
GROUP BY p.ExternalId, p.DisplayName
HAVING count(*) >= 2
