-- Per catalog beer: review count, exact mean and the five rounded means.
WITH s AS (SELECT review_beer_id AS beer_id, COUNT(*) AS n, SUM(review_overall) AS total,
           CAST(SUM(review_overall * 10) AS BIGINT) AS t_overall,
           CAST(SUM(review_aroma) * 10 AS BIGINT) AS t_aroma,
           CAST(SUM(review_appearance) * 10 AS BIGINT) AS t_appearance,
           CAST(SUM(review_palate) * 10 AS BIGINT) AS t_palate,
           CAST(SUM(review_taste) * 10 AS BIGINT) AS t_taste
    FROM beer_reviews  GROUP BY review_beer_id)
SELECT beer_id, COALESCE(n, 0) AS review_count, CAST(total * 10 AS DOUBLE) / (n * 10) AS mean_overall,
       CAST(CAST((((t_overall) - (((t_overall) % n + n) % n)) // n) + CASE WHEN 2 * (((t_overall) % n + n) % n) > n OR (2 * (((t_overall) % n + n) % n) = n AND (((t_overall) - (((t_overall) % n + n) % n)) // n) % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS average_rate, CAST(CAST((((t_aroma) - (((t_aroma) % n + n) % n)) // n) + CASE WHEN 2 * (((t_aroma) % n + n) % n) > n OR (2 * (((t_aroma) % n + n) % n) = n AND (((t_aroma) - (((t_aroma) % n + n) % n)) // n) % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS average_aroma,
       CAST(CAST((((t_appearance) - (((t_appearance) % n + n) % n)) // n) + CASE WHEN 2 * (((t_appearance) % n + n) % n) > n OR (2 * (((t_appearance) % n + n) % n) = n AND (((t_appearance) - (((t_appearance) % n + n) % n)) // n) % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS average_appearance, CAST(CAST((((t_palate) - (((t_palate) % n + n) % n)) // n) + CASE WHEN 2 * (((t_palate) % n + n) % n) > n OR (2 * (((t_palate) % n + n) % n) = n AND (((t_palate) - (((t_palate) % n + n) % n)) // n) % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS average_palate,
       CAST(CAST((((t_taste) - (((t_taste) % n + n) % n)) // n) + CASE WHEN 2 * (((t_taste) % n + n) % n) > n OR (2 * (((t_taste) % n + n) % n) = n AND (((t_taste) - (((t_taste) % n + n) % n)) // n) % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(18,0)) / 10 AS DECIMAL(4,1)) AS average_taste
FROM beers LEFT JOIN s USING (beer_id)
