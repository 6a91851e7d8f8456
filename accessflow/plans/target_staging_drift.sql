WITH a AS (SELECT u.id_user, e.ExtID FROM users u JOIN users_ext e ON u.id_user = e.id_user)
SELECT 'target_only' AS side, a.ExtID, a.id_user FROM a
WHERE lower(a.ExtID) NOT IN (SELECT lower(ExtID) FROM staging WHERE ExtID IS NOT NULL)
UNION ALL
SELECT 'staging_only', s.ExtID, CAST(NULL AS BIGINT) FROM staging s
WHERE s.pending = 0 AND s.Action <> 4 AND lower(s.ExtID) NOT IN (SELECT lower(ExtID) FROM a WHERE ExtID IS NOT NULL)
