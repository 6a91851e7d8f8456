WITH p AS (SELECT DISTINCT ON (ExternalId) ExternalId FROM persons),
a AS (SELECT u.*, e.ExtID FROM users u JOIN users_ext e ON u.id_user = e.id_user),
m AS (SELECT p.ExternalId, count(a.id_user) AS n, min(a.ExtID) AS ext, min(a.id_user) AS uid,
             min(a.dtActivation) AS act, min(a.dtExpiration) AS exp
      FROM p LEFT JOIN a ON lower(p.ExternalId) = lower(a.Dummy2) AND a.Dummy2 <> '' AND p.ExternalId <> ''
      GROUP BY p.ExternalId),
r AS (SELECT *, CASE WHEN n = 1 THEN coalesce(nullif(ext, ''), ExternalId) WHEN n = 0 THEN ExternalId END AS ref FROM m),
g AS (SELECT id_user, count(*) AS c FROM users_groups GROUP BY id_user),
z AS (SELECT id_user, count(*) AS c FROM users_zones GROUP BY id_user)
SELECT r.ExternalId, r.n AS account_count,
       coalesce(lower(r.ref) IN (SELECT lower(ExtID) FROM staging), false) AS staged,
       CASE WHEN n = 1 THEN uid END AS id_user,
       CASE WHEN n = 1 THEN coalesce((act IS NULL OR act <= TIMESTAMP '2025-01-15 12:00:00')
         AND (coalesce(exp = TIMESTAMP '2000-01-01 00:00:00', false)
              OR (exp IS NOT NULL AND exp >= TIMESTAMP '2025-01-15 12:00:00')), false) END AS enabled,
       CASE WHEN n = 1 THEN coalesce(g.c, 0) END AS group_count,
       CASE WHEN n = 1 THEN coalesce(z.c, 0) END AS zone_count
FROM r LEFT JOIN g ON r.uid = g.id_user AND r.n = 1 LEFT JOIN z ON r.uid = z.id_user AND r.n = 1
