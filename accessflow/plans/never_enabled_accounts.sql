SELECT s.ExtID, s.pending, s.ProcessedDateTime,
       coalesce(lower(s.ExtID) IN (SELECT lower(ExtID) FROM users_ext WHERE ExtID IS NOT NULL), false) AS in_target
FROM staging s WHERE s.Action <> 4 AND s.dtActivation = TIMESTAMP '2099-12-01 00:00:00'
