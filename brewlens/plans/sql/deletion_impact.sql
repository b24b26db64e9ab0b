-- Per deletion request, judged alone: target found, reviews and lists its cascade removes.
WITH slots AS (SELECT rec_id, recommendation_user_id AS user_id, 1 AS slot, top1_beer_id AS beer_id FROM recommendations WHERE top1_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 2 AS slot, top2_beer_id AS beer_id FROM recommendations WHERE top2_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 3 AS slot, top3_beer_id AS beer_id FROM recommendations WHERE top3_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 4 AS slot, top4_beer_id AS beer_id FROM recommendations WHERE top4_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 5 AS slot, top5_beer_id AS beer_id FROM recommendations WHERE top5_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 6 AS slot, top6_beer_id AS beer_id FROM recommendations WHERE top6_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 7 AS slot, top7_beer_id AS beer_id FROM recommendations WHERE top7_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 8 AS slot, top8_beer_id AS beer_id FROM recommendations WHERE top8_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 9 AS slot, top9_beer_id AS beer_id FROM recommendations WHERE top9_beer_id IS NOT NULL UNION ALL SELECT rec_id, recommendation_user_id AS user_id, 10 AS slot, top10_beer_id AS beer_id FROM recommendations WHERE top10_beer_id IS NOT NULL),
  d AS (SELECT request_id, entity, CASE WHEN entity = 'user' THEN user_id ELSE beer_id END AS target FROM deletion_requests),
  x AS (SELECT request_id, entity,
  CASE WHEN entity = 'user' THEN target IN (SELECT user_id FROM accounts) ELSE target IN (SELECT beer_id FROM beers) END AS found,
  CASE WHEN entity = 'user' THEN (SELECT COUNT(*) FROM beer_reviews r WHERE r.review_user_id = d.target)
       ELSE (SELECT COUNT(*) FROM beer_reviews r WHERE r.review_beer_id = d.target) END AS reviews,
  CASE WHEN entity = 'user' THEN (SELECT COUNT(*) FROM recommendations x WHERE x.recommendation_user_id = d.target)
       ELSE (SELECT COUNT(DISTINCT rec_id) FROM slots s WHERE s.beer_id = d.target) END AS recommendation_rows
FROM d)
SELECT request_id, entity, COALESCE(found, FALSE) AS found, CASE WHEN found THEN reviews ELSE 0 END AS reviews,
  CASE WHEN found THEN recommendation_rows ELSE 0 END AS recommendation_rows
FROM x
