-- Best ten beers among those with over 1000 reviews of any score.
WITH s AS (SELECT review_beer_id AS beer_id, COUNT(*) AS review_count,
                  CAST(SUM(review_overall) * 10 AS DOUBLE) / (COUNT(*) * 10) AS mean_overall
           FROM beer_reviews GROUP BY 1 HAVING COUNT(*) > 1000),
  r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY mean_overall DESC, beer_id) AS slot FROM s)
SELECT CAST(slot AS INTEGER) AS slot, beer_id, review_count, mean_overall FROM r WHERE slot <= 10
