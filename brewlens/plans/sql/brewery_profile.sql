-- Per brewery as stored: beers, reviewed beers, reviews, exact mean.
WITH s AS (SELECT review_beer_id AS beer_id, COUNT(*) AS n, SUM(review_overall) AS total,
           CAST(SUM(review_overall * 10) AS BIGINT) AS t_overall,
           CAST(SUM(review_aroma) * 10 AS BIGINT) AS t_aroma,
           CAST(SUM(review_appearance) * 10 AS BIGINT) AS t_appearance,
           CAST(SUM(review_palate) * 10 AS BIGINT) AS t_palate,
           CAST(SUM(review_taste) * 10 AS BIGINT) AS t_taste
    FROM beer_reviews  GROUP BY review_beer_id)
SELECT brewery_name, COUNT(*) AS beer_count, COUNT(s.n) AS reviewed_beers,
       CAST(COALESCE(SUM(s.n), 0) AS BIGINT) AS review_count,
       CAST(SUM(s.total) * 10 AS DOUBLE) / (SUM(s.n) * 10) AS mean_overall
FROM beers LEFT JOIN s USING (beer_id) GROUP BY brewery_name
