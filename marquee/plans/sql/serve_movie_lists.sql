-- serve_movie_lists: see marquee.plans.queries.serve_movie_lists
WITH r AS (SELECT request_id, coalesce(limit_param, 15) AS lim FROM lookup_requests WHERE route = 'list'), n AS (SELECT count(*) AS total FROM movie_catalog), p AS (SELECT id, row_number() OVER (ORDER BY id) AS pos FROM movie_catalog), a AS (SELECT request_id, CASE WHEN lim < 0 THEN total ELSE least(lim, total) END AS n_returned FROM r, n)
SELECT a.request_id, a.n_returned, p.id AS last_id FROM a LEFT JOIN p ON p.pos = a.n_returned
