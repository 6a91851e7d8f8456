WITH r AS (SELECT DISTINCT ON (request_id) * FROM requests),
w AS (SELECT *, max(ts) OVER (PARTITION BY person_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT request_id, person_id, seq, ts, CAST(floor(epoch_us(prior) / 1000000.0 - epoch_us(ts) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM w WHERE prior > ts
