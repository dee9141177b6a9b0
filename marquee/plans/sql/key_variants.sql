-- key_variants: see marquee.plans.queries.key_variants
SELECT lower(regexp_replace(movie_title, '^[\s\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS norm_title, title_year, lower(regexp_replace(director_name, '^[\s\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS norm_director, count(DISTINCT unique_key) AS n_keys, list_sort(list(id)) AS ids FROM movie_catalog WHERE movie_title IS NOT NULL AND title_year IS NOT NULL AND director_name IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT unique_key) > 1
