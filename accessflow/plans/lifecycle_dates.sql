WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests)
SELECT request_id, lower(op) AS op,
       CASE lower(op) WHEN 'create' THEN TIMESTAMP '2099-12-01 00:00:00'
                      WHEN 'enable' THEN CAST(CAST(ts AS DATE) AS TIMESTAMP) END AS dtActivation,
       CASE WHEN lower(op) = 'disable' THEN CAST(CAST(ts AS DATE) - INTERVAL 1 DAY AS TIMESTAMP) END AS dtExpiration,
       lower(op) = 'disable' AS sets_expiration
FROM r WHERE lower(op) IN ('create', 'enable', 'disable')
