-- References from reviews and stored lists to missing users or beers.
WITH refs AS (
  SELECT 'beer_reviews' AS table_name, review_id AS row_id, 'review_user_id' AS column_name, review_user_id AS id, 'u' AS kind FROM beer_reviews
  UNION ALL SELECT 'beer_reviews', review_id, 'review_beer_id', review_beer_id, 'b' FROM beer_reviews
  UNION ALL SELECT 'recommendations', rec_id, 'recommendation_user_id', recommendation_user_id, 'u' FROM recommendations
  UNION ALL SELECT 'recommendations', rec_id, 'top1_beer_id', top1_beer_id, 'b' FROM recommendations WHERE top1_beer_id IS NOT NULL UNION ALL SELECT 'recommendations', rec_id, 'top2_beer_id', top2_beer_id, 'b' FROM recommendations WHERE top2_beer_id IS NOT NULL UNION ALL SELECT 'recommendations', rec_id, 'top3_beer_id', top3_beer_id, 'b' FROM recommendations WHERE top3_beer_id IS NOT NULL UNION ALL SELECT 'recommendations', rec_id, 'top4_beer_id', top4_beer_id, 'b' FROM recommendations WHERE top4_beer_id IS NOT NULL UNION ALL SELECT 'recommendations', rec_id, 'top5_beer_id', top5_beer_id, 'b' FROM recommendations WHERE top5_beer_id IS NOT NULL UNION ALL SELECT 'recommendations', rec_id, 'top6_beer_id', top6_beer_id, 'b' FROM recommendations WHERE top6_beer_id IS NOT NULL UNION ALL SELECT 'recommendations', rec_id, 'top7_beer_id', top7_beer_id, 'b' FROM recommendations WHERE top7_beer_id IS NOT NULL UNION ALL SELECT 'recommendations', rec_id, 'top8_beer_id', top8_beer_id, 'b' FROM recommendations WHERE top8_beer_id IS NOT NULL UNION ALL SELECT 'recommendations', rec_id, 'top9_beer_id', top9_beer_id, 'b' FROM recommendations WHERE top9_beer_id IS NOT NULL UNION ALL SELECT 'recommendations', rec_id, 'top10_beer_id', top10_beer_id, 'b' FROM recommendations WHERE top10_beer_id IS NOT NULL)
SELECT table_name, row_id, column_name, id AS missing_id FROM refs
WHERE (kind = 'u' AND id NOT IN (SELECT user_id FROM accounts))
   OR (kind = 'b' AND id NOT IN (SELECT beer_id FROM beers))
