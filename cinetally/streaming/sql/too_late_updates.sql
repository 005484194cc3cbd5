SELECT * FROM rating_updates WHERE published_at > updated_at + INTERVAL 24 HOURS
