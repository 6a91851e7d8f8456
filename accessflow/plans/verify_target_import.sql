WITH a AS (SELECT lower(ExtID) AS k, count(*) AS n, min(FirstName) AS fn, min(LastName) AS ln, min(Title) AS ti, min(Dummy2) AS d2,
                  min(dtActivation) AS act, nullif(min(dtExpiration), TIMESTAMP '2000-01-01') AS exp, min(MobileAppType) - 1 AS app
           FROM users u JOIN users_ext e ON u.id_user = e.id_user GROUP BY 1),
j AS (SELECT s.*, coalesce(n, 0) AS n, list_filter([
        CASE WHEN coalesce(Dummy2, '') <> coalesce(d2, '') THEN 'Dummy2' END,
        CASE WHEN coalesce(FirstName, '') <> coalesce(fn, '') THEN 'FirstName' END,
        CASE WHEN coalesce(LastName, '') <> coalesce(ln, '') THEN 'LastName' END,
        CASE WHEN MobileAppType IS DISTINCT FROM app THEN 'MobileAppType' END,
        CASE WHEN coalesce(Title, '') <> coalesce(ti, '') THEN 'Title' END,
        CASE WHEN dtActivation IS DISTINCT FROM act THEN 'dtActivation' END,
        CASE WHEN dtExpiration IS DISTINCT FROM exp THEN 'dtExpiration' END], lambda x: x IS NOT NULL) AS diffs
      FROM staging s LEFT JOIN a ON lower(s.ExtID) = k WHERE pending = 0),
o AS (SELECT *, CASE WHEN ErrorCode <> 0 THEN 'Failed' WHEN Action = 4 AND n = 0 THEN 'Deleted' WHEN Action = 4 THEN 'NotDeleted'
                     WHEN n = 0 THEN 'Missing' WHEN n > 1 THEN 'Ambiguous' WHEN len(diffs) > 0 THEN 'Differs' ELSE 'Applied' END AS outcome FROM j)
SELECT ExtID, outcome, CASE WHEN outcome = 'Differs' THEN diffs ELSE [] END AS differing_columns, ErrorCode, ErrorMessage FROM o
