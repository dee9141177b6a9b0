-- key_style_conflicts: see marquee.plans.queries.key_style_conflicts
SELECT movie_title, title_year, director_name, count(*) AS n_rows, list_sort(list(id)) AS ids, list_sort(list(unique_key), 'ASC', 'NULLS LAST') AS keys FROM movie_catalog WHERE movie_title IS NOT NULL AND title_year IS NOT NULL AND director_name IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
