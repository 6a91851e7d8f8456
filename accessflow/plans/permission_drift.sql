WITH acc AS (SELECT ExtID, ExtAccessLevelIDList FROM staging WHERE pending = 0 AND Action <> 4),
links AS (SELECT a.ExtID, e.id_user FROM acc a JOIN users_ext e ON lower(a.ExtID) = lower(e.ExtID)),
st AS (SELECT DISTINCT ExtID, lower(trim(item)) AS id FROM (
         SELECT ExtID, unnest(string_split(ExtAccessLevelIDList, ',')) AS item FROM acc
         WHERE lower(ExtID) IN (SELECT lower(ExtID) FROM links)) WHERE trim(item) <> ''),
tg AS (SELECT DISTINCT l.ExtID, lower(g.ExtID) AS id FROM links l
         JOIN users_groups ug ON ug.id_user = l.id_user AND ug.ManagedByDBSync
         JOIN groups_ext g ON g.id_group = ug.id_group WHERE g.ExtID IS NOT NULL AND g.ExtID <> '')
SELECT ExtID, id AS group_ext_id, 'staging_only' AS side FROM (SELECT * FROM st EXCEPT SELECT * FROM tg)
UNION ALL
SELECT ExtID, id, 'target_only' FROM (SELECT * FROM tg EXCEPT SELECT * FROM st)
