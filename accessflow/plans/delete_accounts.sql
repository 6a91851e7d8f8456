WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests WHERE lower(op) = 'delete'),
v AS (SELECT *, CASE WHEN op IS NULL OR lower(op) NOT IN ('create', 'update', 'enable', 'disable', 'delete', 'grant', 'revoke') THEN 'UnknownOperation'
       WHEN lower(op) IN ('disable', 'delete', 'revoke') AND lower(origin) = 'reconciliation' THEN 'ReconciliationNotAllowed'
       WHEN lower(op) <> 'create' AND (account_ref IS NULL OR account_ref = '') THEN 'NoAccountReference'
       WHEN lower(op) = 'create' AND (person_id IS NULL OR person_id = '') THEN 'NoCorrelationValue'
       WHEN lower(op) IN ('grant', 'revoke') AND (permission_kind IS NULL OR permission_kind NOT IN ('group', 'zone')
            OR permission_id IS NULL OR permission_id = '') THEN 'NoPermission' END AS invalid FROM r),
s AS (SELECT lower(ExtID) AS k, count(*) AS n FROM staging GROUP BY 1),
j AS (SELECT v.*, coalesce(s.n, 0) AS n FROM v LEFT JOIN s ON lower(v.account_ref) = s.k),
d AS (SELECT *, CASE WHEN invalid IS NOT NULL OR n > 1 THEN 'Error' WHEN n = 0 THEN 'Skip' ELSE 'Delete' END AS decision FROM j)
SELECT request_id, account_ref, decision,
       CASE WHEN invalid IS NOT NULL THEN invalid WHEN n = 0 THEN 'NotFound' WHEN n > 1 THEN 'MultipleFound' END AS reason,
       decision = 'Error' AS is_error
FROM d
