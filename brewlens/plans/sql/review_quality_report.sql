-- Stored reviews breaking each unenforced rule.
WITH r AS (SELECT *, MIN(review_id) OVER (PARTITION BY review_user_id, review_beer_id) AS first_id FROM beer_reviews)
SELECT * FROM (VALUES
  ('overall_below_1', (SELECT COUNT(*) FROM r WHERE review_overall < 1)),
  ('aroma_out_of_range', (SELECT COUNT(*) FROM r WHERE review_aroma NOT BETWEEN 1 AND 5)),
  ('appearance_out_of_range', (SELECT COUNT(*) FROM r WHERE review_appearance NOT BETWEEN 1 AND 5)),
  ('palate_out_of_range', (SELECT COUNT(*) FROM r WHERE review_palate NOT BETWEEN 1 AND 5)),
  ('taste_out_of_range', (SELECT COUNT(*) FROM r WHERE review_taste NOT BETWEEN 1 AND 5)),
  ('repeat_review', (SELECT COUNT(*) FROM r WHERE review_id > first_id)),
  ('unknown_user', (SELECT COUNT(*) FROM r WHERE review_user_id NOT IN (SELECT user_id FROM accounts))),
  ('unknown_beer', (SELECT COUNT(*) FROM r WHERE review_beer_id NOT IN (SELECT beer_id FROM beers)))
) AS t(check_name, failing_rows)
