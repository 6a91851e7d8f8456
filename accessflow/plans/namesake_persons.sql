WITH p AS (SELECT DISTINCT ON (ExternalId) ExternalId, DisplayName FROM persons)
SELECT lower(DisplayName) AS display_name, count(*) AS person_count, list_sort(list(ExternalId)) AS external_ids
FROM p WHERE DisplayName IS NOT NULL
GROUP BY lower(DisplayName) HAVING count(*) >= 2
