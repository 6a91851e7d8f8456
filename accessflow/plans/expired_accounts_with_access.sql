WITH x AS (SELECT ExtID, dtExpiration,
  CAST(len(list_filter(list_transform(coalesce(string_split(ExtAccessLevelIDList, ','), []), lambda s: trim(s)), lambda s: s <> '')) AS INTEGER) AS group_items,
  CAST(len(list_filter(list_transform(coalesce(string_split(ExtZoneIDList, ','), []), lambda s: trim(s)), lambda s: s <> '')) AS INTEGER) AS zone_items
  FROM staging WHERE Action <> 4 AND dtExpiration IS NOT NULL AND dtExpiration < TIMESTAMP '2025-01-15 12:00:00')
SELECT * FROM x WHERE group_items > 0 OR zone_items > 0
