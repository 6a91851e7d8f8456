WITH a AS (SELECT u.*, e.ExtID FROM users u JOIN users_ext e ON u.id_user = e.id_user),
k AS (SELECT DISTINCT lower(ExternalId) AS k FROM persons WHERE ExternalId <> ''),
o AS (SELECT * FROM a WHERE (Dummy2 IS NULL OR Dummy2 = '' OR lower(Dummy2) NOT IN (SELECT k FROM k))
  AND coalesce((dtActivation IS NULL OR dtActivation <= TIMESTAMP '2025-01-15 12:00:00')
         AND (coalesce(dtExpiration = TIMESTAMP '2000-01-01 00:00:00', false)
              OR (dtExpiration IS NOT NULL AND dtExpiration >= TIMESTAMP '2025-01-15 12:00:00')), false)),
g AS (SELECT id_user, count(*) AS n FROM users_groups GROUP BY id_user),
z AS (SELECT id_user, count(*) AS n FROM users_zones GROUP BY id_user)
SELECT o.id_user, o.ExtID, o.name, o.Dummy2, coalesce(g.n, 0) AS group_count, coalesce(z.n, 0) AS zone_count
FROM o LEFT JOIN g ON o.id_user = g.id_user LEFT JOIN z ON o.id_user = z.id_user
