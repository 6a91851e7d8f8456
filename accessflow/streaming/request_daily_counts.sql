WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests)
SELECT CAST(ts AS DATE) AS day, lower(op) AS op, count(*) AS requests,
       count(*) FILTER (WHERE dry_run) AS dry_runs, count(*) FILTER (WHERE lower(origin) = 'reconciliation') AS reconciliations
FROM r GROUP BY 1, 2
