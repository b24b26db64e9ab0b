-- Catalog beers whose name contains 'Light' and style contains 'Lager', ignoring case.
WITH s AS (SELECT review_beer_id AS beer_id, COUNT(*) AS n, SUM(review_overall) AS total,
           CAST(SUM(review_overall * 10) AS BIGINT) AS t_overall,
           CAST(SUM(review_aroma) * 10 AS BIGINT) AS t_aroma,
           CAST(SUM(review_appearance) * 10 AS BIGINT) AS t_appearance,
           CAST(SUM(review_palate) * 10 AS BIGINT) AS t_palate,
           CAST(SUM(review_taste) * 10 AS BIGINT) AS t_taste
    FROM beer_reviews  GROUP BY review_beer_id)
SELECT beer_id, beer_name, beer_style, COALESCE(n, 0) AS review_count, CAST(CAST((((t_overall) - (((t_overall) % n + n) % n)) // n) + CASE WHEN 2 * (((t_overall) % n + n) % n) > n OR (2 * (((t_overall) % n + n) % n) = n AND (((t_overall) - (((t_overall) % n + n) % n)) // n) % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS average_rate
FROM beers LEFT JOIN s USING (beer_id)
WHERE contains(lower(beer_name), lower('Light')) AND contains(lower(beer_style), lower('Lager'))
