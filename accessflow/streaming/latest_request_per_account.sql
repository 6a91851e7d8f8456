WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests WHERE account_ref IS NOT NULL AND account_ref <> '')
SELECT lower(account_ref) AS account, arg_max(request_id, seq) AS request_id, arg_max(op, seq) AS op,
       arg_max(ts, seq) AS ts, count(*) AS request_count
FROM r GROUP BY 1
