SELECT review_id, review_beer_id AS beer_id, review_overall, count(*) OVER earlier AS prior_reviews,
       sum(CAST(review_overall * 10 AS BIGINT)) OVER earlier / (10.0 * nullif(count(*) OVER earlier, 0)) AS prior_mean
FROM beer_reviews
WINDOW earlier AS (PARTITION BY review_beer_id ORDER BY epoch_us(review_time)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
