-- Per style, the ten best beers among those with at least 30 reviews.
WITH s AS (SELECT review_beer_id AS beer_id, COUNT(*) AS n, SUM(review_overall) AS total,
           CAST(SUM(review_overall * 10) AS BIGINT) AS t_overall,
           CAST(SUM(review_aroma) * 10 AS BIGINT) AS t_aroma,
           CAST(SUM(review_appearance) * 10 AS BIGINT) AS t_appearance,
           CAST(SUM(review_palate) * 10 AS BIGINT) AS t_palate,
           CAST(SUM(review_taste) * 10 AS BIGINT) AS t_taste
    FROM beer_reviews  GROUP BY review_beer_id),
  r AS (SELECT lower(trim(beer_style)) AS style_key, beer_id, n AS review_count,
               CAST(total * 10 AS DOUBLE) / (n * 10) AS mean_overall
        FROM beers JOIN s USING (beer_id) WHERE n >= 30),
  k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY style_key ORDER BY mean_overall DESC, beer_id) AS rank FROM r)
SELECT style_key, CAST(rank AS INTEGER) AS rank, beer_id, review_count, mean_overall FROM k WHERE rank <= 10
