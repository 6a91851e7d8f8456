WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests),
v AS (SELECT request_id, lower(op) AS op,
  CASE WHEN op IS NULL OR lower(op) NOT IN ('create', 'update', 'enable', 'disable', 'delete', 'grant', 'revoke') THEN 'UnknownOperation'
       WHEN lower(op) IN ('disable', 'delete', 'revoke') AND lower(origin) = 'reconciliation' THEN 'ReconciliationNotAllowed'
       WHEN lower(op) <> 'create' AND (account_ref IS NULL OR account_ref = '') THEN 'NoAccountReference'
       WHEN lower(op) = 'create' AND (person_id IS NULL OR person_id = '') THEN 'NoCorrelationValue'
       WHEN lower(op) IN ('grant', 'revoke') AND (permission_kind IS NULL OR permission_kind NOT IN ('group', 'zone')
            OR permission_id IS NULL OR permission_id = '') THEN 'NoPermission'
  END AS reason FROM r)
SELECT request_id, op, reason IS NULL AS valid, reason FROM v
