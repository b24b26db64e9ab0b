-- Per slot: beers shown in stored lists, and those then opened or reviewed by their user.
WITH rows AS (SELECT x.rec_id, x.recommendation_user_id AS user_id,
                     ROW_NUMBER() OVER (PARTITION BY x.recommendation_user_id ORDER BY x.rec_id) AS pos
              FROM recommendations x JOIN accounts a ON a.user_id = x.recommendation_user_id),
  first AS (SELECT rows.rec_id, MIN(r.requested_at) AS shown_at
            FROM api_requests r JOIN rows ON rows.user_id = r.user_id AND (rows.pos - 1) // 10 + 1 = COALESCE(r.params.page, 1)
            WHERE r.route = 'beer_recs' GROUP BY 1),
  slots AS (SELECT rec_id, recommendation_user_id AS user_id,
                   UNNEST([top1_beer_id, top2_beer_id, top3_beer_id, top4_beer_id, top5_beer_id, top6_beer_id, top7_beer_id, top8_beer_id, top9_beer_id, top10_beer_id]) AS beer_id,
                   UNNEST(range(1, 11)) AS slot FROM recommendations),
  shown AS (SELECT s.slot,
                   EXISTS (SELECT 1 FROM api_requests r WHERE r.route = 'beer_detail' AND r.user_id = s.user_id
                           AND r.beer_id = s.beer_id AND r.requested_at >= f.shown_at) AS opened,
                   EXISTS (SELECT 1 FROM beer_reviews r WHERE r.review_user_id = s.user_id
                           AND r.review_beer_id = s.beer_id AND r.review_time >= f.shown_at) AS reviewed
            FROM slots s JOIN first f ON f.rec_id = s.rec_id WHERE s.beer_id IS NOT NULL)
SELECT CAST(n.slot AS INTEGER) AS slot, COUNT(shown.slot) AS shown,
       COUNT(*) FILTER (WHERE opened) AS opened, COUNT(*) FILTER (WHERE reviewed) AS reviewed
FROM (SELECT UNNEST(range(1, 11)) AS slot) n LEFT JOIN shown ON shown.slot = n.slot GROUP BY 1
