-- Stored slots naming a beer the owner has since reviewed validly.
WITH slots AS (SELECT rec_id, recommendation_user_id AS user_id, 1 AS slot, top1_beer_id AS beer_id FROM recommendations WHERE top1_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 2 AS slot, top2_beer_id AS beer_id FROM recommendations WHERE top2_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 3 AS slot, top3_beer_id AS beer_id FROM recommendations WHERE top3_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 4 AS slot, top4_beer_id AS beer_id FROM recommendations WHERE top4_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 5 AS slot, top5_beer_id AS beer_id FROM recommendations WHERE top5_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 6 AS slot, top6_beer_id AS beer_id FROM recommendations WHERE top6_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 7 AS slot, top7_beer_id AS beer_id FROM recommendations WHERE top7_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 8 AS slot, top8_beer_id AS beer_id FROM recommendations WHERE top8_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 9 AS slot, top9_beer_id AS beer_id FROM recommendations WHERE top9_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 10 AS slot, top10_beer_id AS beer_id FROM recommendations WHERE top10_beer_id IS NOT NULL),
  v AS (SELECT review_user_id AS user_id, review_beer_id AS beer_id, COUNT(*) AS valid_reviews
        FROM beer_reviews WHERE review_overall >= 1 GROUP BY 1, 2)
SELECT rec_id, slot, user_id, beer_id, valid_reviews FROM slots JOIN v USING (user_id, beer_id)
