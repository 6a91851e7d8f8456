WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests WHERE account_ref IS NOT NULL AND account_ref <> ''),
s AS (SELECT lower(ExtID) AS k, count(*) AS n, min(ExtID) AS ExtID, min(Action) AS Action, min(pending) AS pending,
             min(dtActivation) AS dtActivation, min(dtExpiration) AS dtExpiration FROM staging GROUP BY 1)
SELECT r.request_id, r.account_ref, coalesce(s.n, 0) AS staging_matches,
       CASE WHEN s.n IS NULL THEN 'none' WHEN s.n = 1 THEN 'one' ELSE 'many' END AS lookup,
       CASE WHEN s.n = 1 THEN s.ExtID END AS ExtID, CASE WHEN s.n = 1 THEN s.Action END AS Action,
       CASE WHEN s.n = 1 THEN s.pending END AS pending, CASE WHEN s.n = 1 THEN s.dtActivation END AS dtActivation,
       CASE WHEN s.n = 1 THEN s.dtExpiration END AS dtExpiration
FROM r LEFT JOIN s ON lower(r.account_ref) = s.k
