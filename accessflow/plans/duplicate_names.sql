SELECT lower(concat_ws(' ', Title, FirstName, LastName)) AS name_key, count(*) AS row_count, list_sort(list(ExtID)) AS ext_ids
FROM staging WHERE Title IS NOT NULL OR FirstName IS NOT NULL OR LastName IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
