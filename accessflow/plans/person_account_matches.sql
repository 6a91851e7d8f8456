WITH p AS (SELECT DISTINCT ON (ExternalId) ExternalId FROM persons),
a AS (SELECT u.id_user, u.Dummy2, e.ExtID FROM users u JOIN users_ext e ON u.id_user = e.id_user),
m AS (SELECT p.ExternalId, count(a.id_user) AS match_count, min(a.ExtID) AS ext, min(a.id_user) AS uid
      FROM p LEFT JOIN a ON lower(p.ExternalId) = lower(a.Dummy2) AND a.Dummy2 <> '' AND p.ExternalId <> ''
      GROUP BY p.ExternalId)
SELECT ExternalId, match_count,
       CASE WHEN match_count = 1 THEN coalesce(nullif(ext, ''), ExternalId)
            WHEN match_count = 0 THEN ExternalId END AS staging_key,
       CASE WHEN match_count = 1 THEN uid END AS matched_id_user
FROM m
