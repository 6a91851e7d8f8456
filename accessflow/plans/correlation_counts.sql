WITH p AS (SELECT DISTINCT ON (ExternalId) * FROM persons),
a AS (SELECT u.*, e.ExtID FROM users u JOIN users_ext e ON u.id_user = e.id_user),
m AS (SELECT p.ExternalId, any_value(p.PrimaryContract IS NOT NULL) AS has_contract, count(a.id_user) AS n
      FROM p LEFT JOIN a ON lower(p.ExternalId) = lower(a.Dummy2) AND a.Dummy2 <> '' AND p.ExternalId <> ''
      GROUP BY p.ExternalId),
pk AS (SELECT DISTINCT lower(ExternalId) AS k FROM persons WHERE ExternalId <> '')
SELECT 'evaluation_grants' AS stage, count(*) AS row_count FROM evaluation
  WHERE lower(System) = 'dooraccess' AND lower(Operation) = 'grant' AND lower(Type) = 'account' AND lower(EntitlementName) = 'account'
UNION ALL SELECT 'persons', count(*) FROM p
UNION ALL SELECT 'accounts', count(*) FROM a
UNION ALL SELECT 'correlated', count(*) FROM m WHERE n = 1 AND has_contract
UNION ALL SELECT 'uncorrelated_persons', count(*) FROM m WHERE n = 0 AND has_contract
UNION ALL SELECT 'uncorrelated_accounts', count(*) FROM a WHERE Dummy2 IS NULL OR Dummy2 = '' OR lower(Dummy2) NOT IN (SELECT k FROM pk)
UNION ALL SELECT 'ambiguous', count(*) FROM m WHERE n >= 2
