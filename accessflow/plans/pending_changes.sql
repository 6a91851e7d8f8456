SELECT ExtID, Action,
       CASE Action WHEN 1 THEN 'create' WHEN 2 THEN 'update' WHEN 3 THEN 'upsert' WHEN 4 THEN 'delete'
                   WHEN 8 THEN 'cancel key' WHEN 9 THEN 'ban' WHEN 10 THEN 'unban' WHEN 11 THEN 'upsert with mobile key'
                   ELSE 'unknown' END AS action_name,
       dtActivation, dtExpiration, ProcessedDateTime
FROM staging WHERE pending = 1
