-- prolific_directors: see marquee.plans.queries.prolific_directors
SELECT director_name, count(*) AS movie_count FROM movie_catalog GROUP BY director_name HAVING count(*) > 5 ORDER BY movie_count DESC
