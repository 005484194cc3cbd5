SELECT * FROM acclaimed_ratings
