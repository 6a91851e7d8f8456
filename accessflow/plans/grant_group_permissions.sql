WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests WHERE lower(op) = 'grant' AND permission_kind = 'group'),
v AS (SELECT *, CASE WHEN op IS NULL OR lower(op) NOT IN ('create', 'update', 'enable', 'disable', 'delete', 'grant', 'revoke') THEN 'UnknownOperation'
       WHEN lower(op) IN ('disable', 'delete', 'revoke') AND lower(origin) = 'reconciliation' THEN 'ReconciliationNotAllowed'
       WHEN lower(op) <> 'create' AND (account_ref IS NULL OR account_ref = '') THEN 'NoAccountReference'
       WHEN lower(op) = 'create' AND (person_id IS NULL OR person_id = '') THEN 'NoCorrelationValue'
       WHEN lower(op) IN ('grant', 'revoke') AND (permission_kind IS NULL OR permission_kind NOT IN ('group', 'zone')
            OR permission_id IS NULL OR permission_id = '') THEN 'NoPermission' END AS invalid FROM r),
s AS (SELECT lower(ExtID) AS k, count(*) AS n, min(ExtAccessLevelIDList) AS lst FROM staging GROUP BY 1),
j AS (SELECT v.*, coalesce(s.n, 0) AS n,
             list_filter(list_transform(coalesce(string_split(s.lst, ','), []), lambda x: trim(x)), lambda x: x <> '') AS raw
      FROM v LEFT JOIN s ON lower(v.account_ref) = s.k),
i AS (SELECT *, list_filter(raw, lambda x, p: NOT list_contains(list_transform(raw[1:p - 1], lambda y: lower(y)), lower(x))) AS items FROM j),
h AS (SELECT *, coalesce(list_contains(list_transform(items, lambda x: lower(x)), lower(permission_id)), false) AS held,
             array_to_string(list_append(items, permission_id), ',') AS nl FROM i),
d AS (SELECT *, CASE WHEN invalid IS NOT NULL OR n <> 1 THEN 'Error' WHEN held THEN 'Skip'
                     WHEN length(nl) > 1024 THEN 'Error' ELSE 'Grant' END AS decision FROM h)
SELECT request_id, account_ref, permission_id, decision,
       CASE WHEN invalid IS NOT NULL THEN invalid WHEN n = 0 THEN 'NotFound' WHEN n > 1 THEN 'MultipleFound'
            WHEN held THEN 'AlreadyHeld' WHEN length(nl) > 1024 THEN 'ListTooLong' END AS reason,
       decision = 'Error' AS is_error, CASE WHEN decision = 'Grant' THEN nl END AS new_list
FROM d
