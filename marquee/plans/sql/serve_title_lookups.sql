-- serve_title_lookups: see marquee.plans.queries.serve_title_lookups
WITH r AS (SELECT request_id, title_param FROM lookup_requests WHERE route = 'title'), m AS (SELECT r.request_id, min(c.id) AS movie_id FROM r JOIN movie_catalog c ON lower(c.movie_title) LIKE '%' || lower(r.title_param) || '%' GROUP BY r.request_id)
SELECT r.request_id, m.movie_id, m.movie_id IS NOT NULL AS found FROM r LEFT JOIN m USING (request_id)
