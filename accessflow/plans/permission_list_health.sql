WITH l AS (
  SELECT ExtID, 'ExtAccessLevelIDList' AS list_name, ExtAccessLevelIDList AS v FROM staging WHERE ExtAccessLevelIDList IS NOT NULL
  UNION ALL SELECT ExtID, 'ExtZoneIDList', ExtZoneIDList FROM staging WHERE ExtZoneIDList IS NOT NULL),
x AS (SELECT ExtID, list_name, v, string_split(v, ',') AS raw FROM l),
y AS (SELECT *, list_transform(raw, lambda s: trim(s)) AS t FROM x),
z AS (SELECT *, list_filter(t, lambda s: s <> '') AS f FROM y)
SELECT ExtID, list_name, CAST(length(v) AS INTEGER) AS raw_length, CAST(len(f) AS INTEGER) AS item_count,
       CAST(len(list_filter(t, lambda s: s = '')) AS INTEGER) AS empty_items,
       CAST(len(f) - len(list_distinct(list_transform(f, lambda s: lower(s)))) AS INTEGER) AS repeated_items,
       len(list_filter(raw, lambda s: s <> trim(s))) > 0 AS padded, length(v) > 1024 AS over_limit
FROM z
