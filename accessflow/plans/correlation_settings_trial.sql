WITH p AS (SELECT DISTINCT ExternalId, Name.FamilyName AS fam FROM persons),
a AS (SELECT u.*, e.ExtID FROM users u JOIN users_ext e ON u.id_user = e.id_user),
s AS (SELECT DISTINCT lower(ExtID) AS k FROM staging WHERE ExtID <> ''),
pk AS (SELECT 'ExternalId=Dummy2' AS setting, ExternalId, ExternalId AS v FROM p UNION ALL
       SELECT 'ExternalId=Title', ExternalId, ExternalId FROM p UNION ALL
       SELECT 'ExternalId=ExtID', ExternalId, ExternalId FROM p UNION ALL
       SELECT 'Name.FamilyName=LastName', ExternalId, fam FROM p UNION ALL
       SELECT 'off', ExternalId, 'off' FROM p),
ak AS (SELECT 'ExternalId=Dummy2' AS setting, ExtID, lower(Dummy2) AS k FROM a UNION ALL
       SELECT 'ExternalId=Title', ExtID, lower(Title) FROM a UNION ALL
       SELECT 'ExternalId=ExtID', ExtID, lower(ExtID) FROM a UNION ALL
       SELECT 'Name.FamilyName=LastName', ExtID, lower(LastName) FROM a UNION ALL
       SELECT 'off', ExtID, NULL FROM a),
g AS (SELECT setting, k, count(*) AS n, min(ExtID) AS ext FROM ak WHERE k <> '' GROUP BY ALL),
m AS (SELECT pk.setting, ExternalId, v, coalesce(n, 0) AS n, coalesce(nullif(ext, ''), ExternalId) AS ref
      FROM pk LEFT JOIN g ON pk.setting = g.setting AND lower(v) = g.k),
o AS (SELECT *, CASE WHEN v IS NULL OR v = '' THEN 'no_value' WHEN n > 1 THEN 'multiple_found'
                     WHEN lower(ref) IN (SELECT k FROM s) THEN CASE WHEN n = 1 THEN 'correlate' ELSE 'create_update' END
                     ELSE 'create' END AS outcome FROM m),
u AS (SELECT setting, count(*) AS unowned FROM ak
      WHERE k IS NULL OR k = '' OR NOT EXISTS (SELECT 1 FROM pk WHERE pk.setting = ak.setting AND lower(pk.v) = ak.k) GROUP BY 1)
SELECT o.setting, count(*) AS persons, count(*) FILTER (outcome = 'no_value') AS no_value,
       count(*) FILTER (outcome = 'multiple_found') AS multiple_found, count(*) FILTER (outcome = 'correlate') AS correlate,
       count(*) FILTER (outcome = 'create_update') AS create_update, count(*) FILTER (outcome = 'create') AS create,
       coalesce(any_value(unowned), 0) AS unowned_accounts
FROM o LEFT JOIN u ON o.setting = u.setting GROUP BY 1
