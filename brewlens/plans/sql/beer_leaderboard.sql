-- Every catalog beer ranked by exact mean overall rating, unreviewed last.
WITH s AS (SELECT review_beer_id AS beer_id, COUNT(*) AS n, SUM(review_overall) AS total,
           CAST(SUM(review_overall * 10) AS BIGINT) AS t_overall,
           CAST(SUM(review_aroma) * 10 AS BIGINT) AS t_aroma,
           CAST(SUM(review_appearance) * 10 AS BIGINT) AS t_appearance,
           CAST(SUM(review_palate) * 10 AS BIGINT) AS t_palate,
           CAST(SUM(review_taste) * 10 AS BIGINT) AS t_taste
    FROM beer_reviews  GROUP BY review_beer_id),
  r AS (SELECT b.*, s.n, s.t_overall, CAST(s.total * 10 AS DOUBLE) / (s.n * 10) AS m FROM beers b LEFT JOIN s USING (beer_id))
SELECT ROW_NUMBER() OVER (ORDER BY m DESC NULLS LAST, beer_id) AS position, beer_id, beer_name,
       beer_style, brewery_name, beer_abv, CAST(CAST((((t_overall) - (((t_overall) % n + n) % n)) // n) + CASE WHEN 2 * (((t_overall) % n + n) % n) > n OR (2 * (((t_overall) % n + n) % n) = n AND (((t_overall) - (((t_overall) % n + n) % n)) // n) % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS average_rate, '/media/' || COALESCE(NULLIF(beer_image, ''), 'images.jpg') AS beer_image
FROM r
