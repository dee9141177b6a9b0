-- top_countries: see marquee.plans.queries.top_countries
SELECT country, count(*) AS movie_count FROM movie_catalog GROUP BY country ORDER BY movie_count DESC, country ASC NULLS FIRST LIMIT 5
