WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests WHERE lower(op) = 'disable'),
v AS (SELECT *, CASE WHEN op IS NULL OR lower(op) NOT IN ('create', 'update', 'enable', 'disable', 'delete', 'grant', 'revoke') THEN 'UnknownOperation'
       WHEN lower(op) IN ('disable', 'delete', 'revoke') AND lower(origin) = 'reconciliation' THEN 'ReconciliationNotAllowed'
       WHEN lower(op) <> 'create' AND (account_ref IS NULL OR account_ref = '') THEN 'NoAccountReference'
       WHEN lower(op) = 'create' AND (person_id IS NULL OR person_id = '') THEN 'NoCorrelationValue'
       WHEN lower(op) IN ('grant', 'revoke') AND (permission_kind IS NULL OR permission_kind NOT IN ('group', 'zone')
            OR permission_id IS NULL OR permission_id = '') THEN 'NoPermission' END AS invalid FROM r),
s AS (SELECT lower(ExtID) AS k, count(*) AS n, min(Action) AS Action, min(dtActivation) AS act, min(dtExpiration) AS exp
      FROM staging GROUP BY 1),
j AS (SELECT v.*, coalesce(s.n, 0) AS n, s.Action, s.act, s.exp,
             CASE WHEN CAST(s.act AS DATE) >= DATE '2025-01-14' THEN TIMESTAMP '2025-01-13 00:00:00' ELSE s.act END AS new_act
      FROM v LEFT JOIN s ON lower(v.account_ref) = s.k),
c AS (SELECT *, list_sort(list_filter([
        CASE WHEN Action IS DISTINCT FROM 3 THEN 'Action' END,
        CASE WHEN act IS DISTINCT FROM new_act THEN 'dtActivation' END,
        CASE WHEN exp IS DISTINCT FROM TIMESTAMP '2025-01-14 00:00:00' THEN 'dtExpiration' END], lambda x: x IS NOT NULL)) AS ch FROM j),
d AS (SELECT *, CASE WHEN invalid IS NOT NULL OR n > 1 THEN 'Error' WHEN n = 0 THEN 'Skip'
                     WHEN len(ch) = 0 THEN 'NoChange' ELSE 'Disable' END AS decision FROM c)
SELECT request_id, account_ref, decision,
       CASE WHEN invalid IS NOT NULL THEN invalid WHEN n = 0 THEN 'NotFound' WHEN n > 1 THEN 'MultipleFound' END AS reason,
       decision = 'Error' AS is_error,
       CASE WHEN decision = 'Disable' THEN ch ELSE CAST([] AS VARCHAR[]) END AS changed_columns,
       CASE WHEN decision = 'Disable' THEN new_act WHEN decision = 'NoChange' THEN act END AS new_dtActivation,
       CASE WHEN decision = 'Disable' THEN TIMESTAMP '2025-01-14 00:00:00' WHEN decision = 'NoChange' THEN exp END AS new_dtExpiration
FROM d
