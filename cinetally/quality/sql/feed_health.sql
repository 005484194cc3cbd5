SELECT make_timestamp(epoch_us(published_at))::DATE AS published_on,
    count(DISTINCT update_id) AS updates,
    count(*) - updates AS repeats,
    count(DISTINCT update_id) FILTER (delay > 86400) AS too_late,
    count(DISTINCT update_id) FILTER (isnan(average_rating) OR average_rating NOT BETWEEN 1 AND 10)
        AS off_scale,
    max(delay) AS longest_delay_seconds
FROM (SELECT *, (epoch_us(published_at) - epoch_us(updated_at)) / 1e6 AS delay FROM rating_updates)
GROUP BY published_on
