-- Each beer detail request: facts, five means and the caller's latest review id.
WITH s AS (SELECT review_beer_id AS beer_id, COUNT(*) AS n, SUM(review_overall) AS total,
           CAST(SUM(review_overall * 10) AS BIGINT) AS t_overall,
           CAST(SUM(review_aroma) * 10 AS BIGINT) AS t_aroma,
           CAST(SUM(review_appearance) * 10 AS BIGINT) AS t_appearance,
           CAST(SUM(review_palate) * 10 AS BIGINT) AS t_palate,
           CAST(SUM(review_taste) * 10 AS BIGINT) AS t_taste
    FROM beer_reviews  GROUP BY review_beer_id),
  own AS (SELECT review_user_id AS user_id, review_beer_id AS beer_id, MAX(review_id) AS is_reviewed
          FROM beer_reviews GROUP BY 1, 2)
SELECT q.request_id, q.user_id, b.beer_id, b.beer_name, b.beer_style, b.brewery_name, b.beer_abv,
       CAST(CAST((((s.t_overall) - (((s.t_overall) % s.n + s.n) % s.n)) // s.n) + CASE WHEN 2 * (((s.t_overall) % s.n + s.n) % s.n) > s.n OR (2 * (((s.t_overall) % s.n + s.n) % s.n) = s.n AND (((s.t_overall) - (((s.t_overall) % s.n + s.n) % s.n)) // s.n) % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS average_rate, CAST(CAST((((s.t_aroma) - (((s.t_aroma) % s.n + s.n) % s.n)) // s.n) + CASE WHEN 2 * (((s.t_aroma) % s.n + s.n) % s.n) > s.n OR (2 * (((s.t_aroma) % s.n + s.n) % s.n) = s.n AND (((s.t_aroma) - (((s.t_aroma) % s.n + s.n) % s.n)) // s.n) % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS average_aroma,
       CAST(CAST((((s.t_appearance) - (((s.t_appearance) % s.n + s.n) % s.n)) // s.n) + CASE WHEN 2 * (((s.t_appearance) % s.n + s.n) % s.n) > s.n OR (2 * (((s.t_appearance) % s.n + s.n) % s.n) = s.n AND (((s.t_appearance) - (((s.t_appearance) % s.n + s.n) % s.n)) // s.n) % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS average_appearance, CAST(CAST((((s.t_palate) - (((s.t_palate) % s.n + s.n) % s.n)) // s.n) + CASE WHEN 2 * (((s.t_palate) % s.n + s.n) % s.n) > s.n OR (2 * (((s.t_palate) % s.n + s.n) % s.n) = s.n AND (((s.t_palate) - (((s.t_palate) % s.n + s.n) % s.n)) // s.n) % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS average_palate,
       CAST(CAST((((s.t_taste) - (((s.t_taste) % s.n + s.n) % s.n)) // s.n) + CASE WHEN 2 * (((s.t_taste) % s.n + s.n) % s.n) > s.n OR (2 * (((s.t_taste) % s.n + s.n) % s.n) = s.n AND (((s.t_taste) - (((s.t_taste) % s.n + s.n) % s.n)) // s.n) % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS average_taste,
       '/media/' || COALESCE(NULLIF(b.beer_image, ''), 'images.jpg') AS beer_image, own.is_reviewed
FROM api_requests q JOIN beers b ON b.beer_id = q.beer_id
LEFT JOIN s ON s.beer_id = b.beer_id
LEFT JOIN own ON own.user_id = q.user_id AND own.beer_id = q.beer_id
WHERE q.route = 'beer_detail' AND q.user_id IS NOT NULL
