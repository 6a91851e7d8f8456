SELECT 'group' AS kind, id_group AS id, ExtID FROM groups_ext WHERE ExtID IS NOT NULL AND ExtID <> ''
UNION ALL
SELECT 'zone', id_zone, ExtZoneID FROM zones WHERE ExtZoneID IS NOT NULL AND ExtZoneID <> ''
