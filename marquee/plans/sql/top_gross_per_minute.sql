-- top_gross_per_minute: see marquee.plans.queries.top_gross_per_minute
SELECT id, movie_title, CASE WHEN duration <> 0 THEN gross / duration END AS gross_per_minute FROM movie_catalog WHERE gross IS NOT NULL AND duration IS NOT NULL ORDER BY gross_per_minute DESC NULLS LAST, id LIMIT 5
