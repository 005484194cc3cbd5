SELECT DISTINCT * FROM rating_updates
WHERE epoch_us(published_at) - epoch_us(updated_at) <= 86400000000
