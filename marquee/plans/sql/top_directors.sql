-- top_directors: see marquee.plans.queries.top_directors
SELECT director_name, count(*) AS movie_count FROM movie_catalog WHERE director_name IS NOT NULL GROUP BY director_name ORDER BY movie_count DESC, director_name LIMIT 10
