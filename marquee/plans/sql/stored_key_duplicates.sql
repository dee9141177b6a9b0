-- stored_key_duplicates: see marquee.plans.queries.stored_key_duplicates
SELECT unique_key, count(*) AS n_rows, list_sort(list(id)) AS ids
FROM movie_catalog
WHERE unique_key IS NOT NULL
GROUP BY unique_key
HAVING count(*) > 1
