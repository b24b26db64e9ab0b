-- Every row removed by the deletion batch and its cascade.
WITH slots AS (SELECT rec_id, recommendation_user_id AS user_id, 1 AS slot, top1_beer_id AS beer_id FROM recommendations WHERE top1_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 2 AS slot, top2_beer_id AS beer_id FROM recommendations WHERE top2_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 3 AS slot, top3_beer_id AS beer_id FROM recommendations WHERE top3_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 4 AS slot, top4_beer_id AS beer_id FROM recommendations WHERE top4_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 5 AS slot, top5_beer_id AS beer_id FROM recommendations WHERE top5_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 6 AS slot, top6_beer_id AS beer_id FROM recommendations WHERE top6_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 7 AS slot, top7_beer_id AS beer_id FROM recommendations WHERE top7_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 8 AS slot, top8_beer_id AS beer_id FROM recommendations WHERE top8_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 9 AS slot, top9_beer_id AS beer_id FROM recommendations WHERE top9_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 10 AS slot, top10_beer_id AS beer_id FROM recommendations WHERE top10_beer_id IS NOT NULL),
  du AS (SELECT DISTINCT user_id FROM deletion_requests WHERE entity = 'user' AND user_id IN (SELECT user_id FROM accounts)),
  db AS (SELECT DISTINCT beer_id FROM deletion_requests WHERE entity = 'beer' AND beer_id IN (SELECT beer_id FROM beers))
SELECT 'accounts' AS table_name, user_id AS row_id FROM du
UNION ALL SELECT 'beers', beer_id FROM db
UNION ALL SELECT DISTINCT 'beer_reviews', review_id FROM beer_reviews
  WHERE review_user_id IN (SELECT user_id FROM du) OR review_beer_id IN (SELECT beer_id FROM db)
UNION ALL SELECT DISTINCT 'recommendations', rec_id FROM recommendations
  WHERE recommendation_user_id IN (SELECT user_id FROM du)
     OR rec_id IN (SELECT rec_id FROM slots WHERE beer_id IN (SELECT beer_id FROM db))
