-- The published table equals its input rows.
SELECT * FROM recommendations
