-- director_summary: see marquee.plans.queries.director_summary
SELECT director_name, count(*) AS movie_count, avg(imdb_score) AS avg_score, sum(gross) AS total_gross, min(title_year) AS first_year, max(title_year) AS last_year FROM movie_catalog WHERE director_name IS NOT NULL GROUP BY director_name
