-- Each catalog search request's page of matching beers in id order.
WITH req AS (
    SELECT request_id, COALESCE(params.beer_name, '') AS nt, COALESCE(params.beer_style, '') AS st,
           COALESCE(params.page, 1) AS page
    FROM api_requests WHERE route = 'beer' AND user_id IS NOT NULL),
  q AS (SELECT DISTINCT nt, st FROM req),
  m AS (SELECT q.nt, q.st, b.beer_id FROM q JOIN beers b
        ON (q.nt = '' OR contains(lower(b.beer_name), lower(q.nt)))
       AND (q.st = '' OR contains(lower(b.beer_style), lower(q.st)))),
  s AS (SELECT review_beer_id AS beer_id, COUNT(*) AS n, SUM(review_overall) AS total,
           CAST(SUM(review_overall * 10) AS BIGINT) AS t_overall,
           CAST(SUM(review_aroma) * 10 AS BIGINT) AS t_aroma,
           CAST(SUM(review_appearance) * 10 AS BIGINT) AS t_appearance,
           CAST(SUM(review_palate) * 10 AS BIGINT) AS t_palate,
           CAST(SUM(review_taste) * 10 AS BIGINT) AS t_taste
    FROM beer_reviews  GROUP BY review_beer_id),
  tot AS (SELECT nt, st, COUNT(*) AS total_count FROM m GROUP BY 1, 2),
  num AS (SELECT nt, st, beer_id, ROW_NUMBER() OVER (PARTITION BY nt, st ORDER BY beer_id) AS pos FROM m)
SELECT req.request_id, CAST((num.pos - 1) % 10 + 1 AS INTEGER) AS position, tot.total_count, b.beer_id,
       b.beer_name, b.beer_style, CAST(CAST((((s.t_overall) - (((s.t_overall) % s.n + s.n) % s.n)) // s.n) + CASE WHEN 2 * (((s.t_overall) % s.n + s.n) % s.n) > s.n OR (2 * (((s.t_overall) % s.n + s.n) % s.n) = s.n AND (((s.t_overall) - (((s.t_overall) % s.n + s.n) % s.n)) // s.n) % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS average_rate,
       '/media/' || COALESCE(NULLIF(b.beer_image, ''), 'images.jpg') AS beer_image
FROM req JOIN num ON num.nt = req.nt AND num.st = req.st AND (num.pos - 1) // 10 + 1 = req.page
JOIN tot ON tot.nt = req.nt AND tot.st = req.st
JOIN beers b ON b.beer_id = num.beer_id LEFT JOIN s ON s.beer_id = b.beer_id
