WITH acc AS (SELECT ExtID, ExtZoneIDList FROM staging WHERE pending = 0 AND Action <> 4),
links AS (SELECT a.ExtID, e.id_user FROM acc a JOIN users_ext e ON lower(a.ExtID) = lower(e.ExtID)),
st AS (SELECT DISTINCT ExtID, lower(trim(item)) AS id FROM (
         SELECT ExtID, unnest(string_split(ExtZoneIDList, ',')) AS item FROM acc
         WHERE lower(ExtID) IN (SELECT lower(ExtID) FROM links)) WHERE trim(item) <> ''),
tg AS (SELECT DISTINCT l.ExtID, lower(z.ExtZoneID) AS id FROM links l
         JOIN users_zones uz ON uz.id_user = l.id_user AND uz.ManagedByDBSync
         JOIN zones z ON z.id_zone = uz.id_zone WHERE z.ExtZoneID IS NOT NULL AND z.ExtZoneID <> '')
SELECT ExtID, id AS zone_ext_id, 'staging_only' AS side FROM (SELECT * FROM st EXCEPT SELECT * FROM tg)
UNION ALL
SELECT ExtID, id, 'target_only' FROM (SELECT * FROM tg EXCEPT SELECT * FROM st)
