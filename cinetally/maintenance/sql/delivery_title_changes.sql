SELECT tconst, field[1] AS field_name, field[2] AS old_value, field[3] AS new_value
FROM (
    SELECT tconst, o.genres IS DISTINCT FROM n.genres AS genres_differ, unnest([
        ['title_type', o.title_type, n.title_type],
        ['primary_title', o.primary_title, n.primary_title],
        ['original_title', o.original_title, n.original_title],
        ['is_adult', o.is_adult::VARCHAR, n.is_adult::VARCHAR],
        ['start_year', o.start_year::VARCHAR, n.start_year::VARCHAR],
        ['end_year', o.end_year::VARCHAR, n.end_year::VARCHAR],
        ['runtime_minutes', o.runtime_minutes::VARCHAR, n.runtime_minutes::VARCHAR],
        ['genres', array_to_string(o.genres, ','), array_to_string(n.genres, ',')]
    ]) AS field
    FROM current_titles o JOIN delivered_titles n USING (tconst)
)
WHERE if(field_name = 'genres', genres_differ, old_value IS DISTINCT FROM new_value)
