-- Page envelope of every signed-in list request.
WITH req AS (
    SELECT request_id, COALESCE(params.beer_name, '') AS nt, COALESCE(params.beer_style, '') AS st,
           COALESCE(params.page, 1) AS page
    FROM api_requests WHERE route = 'beer' AND user_id IS NOT NULL),
  q AS (SELECT DISTINCT nt, st FROM req),
  m AS (SELECT q.nt, q.st, b.beer_id FROM q JOIN beers b
        ON (q.nt = '' OR contains(lower(b.beer_name), lower(q.nt)))
       AND (q.st = '' OR contains(lower(b.beer_style), lower(q.st)))),
  tot AS (SELECT nt, st, COUNT(*) AS n FROM m GROUP BY 1, 2),
  hist AS (SELECT review_user_id AS user_id, COUNT(*) AS n FROM beer_reviews
           WHERE review_beer_id IN (SELECT beer_id FROM beers) GROUP BY 1),
  recs AS (SELECT recommendation_user_id AS user_id, COUNT(*) AS n FROM recommendations
           WHERE recommendation_user_id IN (SELECT user_id FROM accounts) GROUP BY 1),
  t AS (
    SELECT req.request_id, 'beer' AS route, req.page, COALESCE(tot.n, 0) AS total_count
    FROM req LEFT JOIN tot ON tot.nt = req.nt AND tot.st = req.st
    UNION ALL
    SELECT q.request_id, q.route, COALESCE(q.params.page, 1),
           CASE q.route WHEN 'beer_rates' THEN (SELECT COUNT(*) FROM beers)
                        WHEN 'beer_review' THEN COALESCE(hist.n, 0)
                        ELSE COALESCE(recs.n, 0) END
    FROM api_requests q LEFT JOIN hist ON hist.user_id = q.user_id LEFT JOIN recs ON recs.user_id = q.user_id
    WHERE q.route IN ('beer_rates', 'beer_review', 'beer_recs') AND q.user_id IS NOT NULL),
  e AS (SELECT *, GREATEST(1, CAST(ceil(total_count / 10.0) AS BIGINT)) AS pages FROM t)
SELECT request_id, route, CAST(total_count AS BIGINT) AS total_count, pages, CAST(page AS INTEGER) AS page,
       page BETWEEN 1 AND pages AS found, page BETWEEN 1 AND pages AND page < pages AS has_next,
       page BETWEEN 1 AND pages AND page > 1 AS has_previous
FROM e
