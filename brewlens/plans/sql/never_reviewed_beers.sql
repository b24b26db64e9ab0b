-- Catalog beers no review mentions.
SELECT beer_id, beer_name, brewery_name FROM beers
WHERE beer_id NOT IN (SELECT review_beer_id FROM beer_reviews)
