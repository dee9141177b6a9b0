-- top_grossing: see marquee.plans.queries.top_grossing
SELECT id, movie_title, gross FROM movie_catalog ORDER BY gross DESC NULLS LAST, id LIMIT 10
