SELECT * FROM live_ratings
