SELECT * FROM rating_updates WHERE isnan(average_rating) OR average_rating NOT BETWEEN 1 AND 10
