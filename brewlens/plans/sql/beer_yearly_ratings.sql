-- Per beer and UTC year: review count and exact mean.
SELECT review_beer_id AS beer_id, CAST(year(timezone('UTC', review_time)) AS INTEGER) AS year,
       COUNT(*) AS review_count, CAST(SUM(review_overall) * 10 AS DOUBLE) / (COUNT(*) * 10) AS mean_overall
FROM beer_reviews GROUP BY 1, 2
