WITH a AS (SELECT DISTINCT u.id_user, e.ExtID, u.Dummy2, u.Title, u.FirstName, u.LastName FROM users u JOIN users_ext e ON u.id_user = e.id_user),
p AS (SELECT DISTINCT ExternalId, DisplayName FROM persons),
free AS (SELECT ExternalId, replace(strip_accents(lower(ExternalId)), ' ', '') AS number, replace(strip_accents(lower(DisplayName)), ' ', '') AS name
         FROM p WHERE lower(ExternalId) NOT IN (SELECT lower(Dummy2) FROM a WHERE Dummy2 <> '')),
o AS (SELECT id_user, ExtID, [replace(strip_accents(lower(x)), ' ', '') FOR x IN [Dummy2, Title, ExtID]] AS numbers,
             replace(strip_accents(lower(coalesce(FirstName, '') || coalesce(LastName, ''))), ' ', '') AS name
      FROM a WHERE coalesce(Dummy2, '') = '' OR lower(Dummy2) NOT IN (SELECT lower(ExternalId) FROM p)),
m AS (SELECT id_user, ExtID, 1 AS rank, ExternalId FROM o JOIN free f ON f.number <> '' AND list_contains(o.numbers, f.number)
      UNION ALL SELECT id_user, ExtID, 2, ExternalId FROM o JOIN free f ON f.name <> '' AND f.name = o.name
      UNION ALL SELECT id_user, ExtID, 3, ExternalId FROM o JOIN free f
        ON f.name <> '' AND o.name <> '' AND abs(length(f.name) - length(o.name)) <= 1 AND levenshtein(f.name, o.name) = 1),
g AS (SELECT id_user, ExtID, rank, count(*) AS n, min(ExternalId) AS ExternalId FROM m GROUP BY id_user, ExtID, rank),
s AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY id_user, ExtID ORDER BY rank) = 1)
SELECT o.id_user, o.ExtID, ['number', 'name', 'similar_name'][rank] AS evidence, coalesce(n, 0) AS candidates,
       CASE WHEN n = 1 THEN ExternalId END AS ExternalId
FROM o LEFT JOIN s ON o.id_user = s.id_user AND o.ExtID = s.ExtID
