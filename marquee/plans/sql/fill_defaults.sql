-- fill_defaults: see marquee.plans.queries.fill_defaults
SELECT id, coalesce(gross, 0.0) AS gross, coalesce(budget, 0.0) AS budget, coalesce(content_rating, 'Not Rated') AS content_rating FROM movie_catalog
