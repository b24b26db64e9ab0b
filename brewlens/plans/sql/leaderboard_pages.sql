-- Each leaderboard request's page of the ranking.
WITH s AS (SELECT review_beer_id AS beer_id, COUNT(*) AS n, SUM(review_overall) AS total,
           CAST(SUM(review_overall * 10) AS BIGINT) AS t_overall,
           CAST(SUM(review_aroma) * 10 AS BIGINT) AS t_aroma,
           CAST(SUM(review_appearance) * 10 AS BIGINT) AS t_appearance,
           CAST(SUM(review_palate) * 10 AS BIGINT) AS t_palate,
           CAST(SUM(review_taste) * 10 AS BIGINT) AS t_taste
    FROM beer_reviews  GROUP BY review_beer_id),
  r AS (SELECT b.*, s.n, s.t_overall, CAST(s.total * 10 AS DOUBLE) / (s.n * 10) AS m FROM beers b LEFT JOIN s USING (beer_id)),
  k AS (SELECT *, ROW_NUMBER() OVER (ORDER BY m DESC NULLS LAST, beer_id) AS pos FROM r),
  req AS (SELECT request_id, COALESCE(params.page, 1) AS page FROM api_requests
          WHERE route = 'beer_rates' AND user_id IS NOT NULL)
SELECT req.request_id, CAST((k.pos - 1) % 10 + 1 AS INTEGER) AS position, (SELECT COUNT(*) FROM beers) AS total_count,
       k.beer_id, k.beer_name, k.beer_style, k.brewery_name, k.beer_abv, CAST(CAST((((k.t_overall) - (((k.t_overall) % k.n + k.n) % k.n)) // k.n) + CASE WHEN 2 * (((k.t_overall) % k.n + k.n) % k.n) > k.n OR (2 * (((k.t_overall) % k.n + k.n) % k.n) = k.n AND (((k.t_overall) - (((k.t_overall) % k.n + k.n) % k.n)) // k.n) % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS average_rate,
       '/media/' || COALESCE(NULLIF(k.beer_image, ''), 'images.jpg') AS beer_image
FROM req JOIN k ON (k.pos - 1) // 10 + 1 = req.page
