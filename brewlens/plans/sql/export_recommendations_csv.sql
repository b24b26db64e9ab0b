-- The stored lists in bulk-loader form.
SELECT recommendation_user_id AS user_id, top1_beer_id AS Rec0, top2_beer_id AS Rec1, top3_beer_id AS Rec2, top4_beer_id AS Rec3, top5_beer_id AS Rec4, top6_beer_id AS Rec5, top7_beer_id AS Rec6, top8_beer_id AS Rec7, top9_beer_id AS Rec8, top10_beer_id AS Rec9
FROM recommendations
