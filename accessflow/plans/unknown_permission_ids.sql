WITH items AS (
  SELECT DISTINCT ExtID, list_name, lower(item) AS item FROM (
    SELECT ExtID, 'ExtAccessLevelIDList' AS list_name, trim(unnest(string_split(ExtAccessLevelIDList, ','))) AS item FROM staging
    UNION ALL
    SELECT ExtID, 'ExtZoneIDList', trim(unnest(string_split(ExtZoneIDList, ','))) FROM staging) WHERE item <> ''),
known AS (
  SELECT 'ExtAccessLevelIDList' AS list_name, lower(ExtID) AS item FROM groups_ext WHERE ExtID IS NOT NULL AND ExtID <> ''
  UNION SELECT 'ExtZoneIDList', lower(ExtZoneID) FROM zones WHERE ExtZoneID IS NOT NULL AND ExtZoneID <> '')
SELECT i.ExtID, i.list_name, i.item FROM items i
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.list_name = i.list_name AND k.item = i.item)
