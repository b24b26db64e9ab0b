-- Stored lists without gaps, repeats or removed beers.
WITH slots AS (SELECT rec_id, recommendation_user_id AS user_id, 1 AS slot, top1_beer_id AS beer_id FROM recommendations WHERE top1_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 2 AS slot, top2_beer_id AS beer_id FROM recommendations WHERE top2_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 3 AS slot, top3_beer_id AS beer_id FROM recommendations WHERE top3_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 4 AS slot, top4_beer_id AS beer_id FROM recommendations WHERE top4_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 5 AS slot, top5_beer_id AS beer_id FROM recommendations WHERE top5_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 6 AS slot, top6_beer_id AS beer_id FROM recommendations WHERE top6_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 7 AS slot, top7_beer_id AS beer_id FROM recommendations WHERE top7_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 8 AS slot, top8_beer_id AS beer_id FROM recommendations WHERE top8_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 9 AS slot, top9_beer_id AS beer_id FROM recommendations WHERE top9_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 10 AS slot, top10_beer_id AS beer_id FROM recommendations WHERE top10_beer_id IS NOT NULL),
  firsts AS (SELECT rec_id, beer_id, MIN(slot) AS first_slot FROM slots GROUP BY rec_id, beer_id),
  kept AS (SELECT s.rec_id, s.beer_id, ROW_NUMBER() OVER (PARTITION BY s.rec_id ORDER BY s.slot) AS k
           FROM slots s JOIN firsts f ON f.rec_id = s.rec_id AND f.beer_id = s.beer_id AND f.first_slot = s.slot
           WHERE s.beer_id IN (SELECT beer_id FROM beers))
SELECT r.rec_id, r.recommendation_user_id,
       MAX(CASE WHEN k.k = 1 THEN k.beer_id END) AS top1_beer_id, MAX(CASE WHEN k.k = 2 THEN k.beer_id END) AS top2_beer_id, MAX(CASE WHEN k.k = 3 THEN k.beer_id END) AS top3_beer_id, MAX(CASE WHEN k.k = 4 THEN k.beer_id END) AS top4_beer_id, MAX(CASE WHEN k.k = 5 THEN k.beer_id END) AS top5_beer_id, MAX(CASE WHEN k.k = 6 THEN k.beer_id END) AS top6_beer_id, MAX(CASE WHEN k.k = 7 THEN k.beer_id END) AS top7_beer_id, MAX(CASE WHEN k.k = 8 THEN k.beer_id END) AS top8_beer_id, MAX(CASE WHEN k.k = 9 THEN k.beer_id END) AS top9_beer_id, MAX(CASE WHEN k.k = 10 THEN k.beer_id END) AS top10_beer_id
FROM recommendations r LEFT JOIN kept k ON k.rec_id = r.rec_id GROUP BY 1, 2
