SELECT table_name, fields[1] AS record_id,
    array_to_string([coalesce(field, '\N') FOR field IN fields], chr(9)) AS line_text
FROM (
    SELECT 'title_basics' AS table_name, [
        tconst, title_type, primary_title, original_title, is_adult::VARCHAR,
        start_year::VARCHAR, end_year::VARCHAR, runtime_minutes::VARCHAR,
        if(genres IN ([], ['']), ',', array_to_string(genres, ','))
    ] AS fields
    FROM current_titles
    UNION ALL
    SELECT 'title_ratings', [
        tconst,
        CASE
            WHEN isnan(average_rating) THEN 'NaN'
            WHEN isinf(average_rating) THEN if(average_rating > 0, 'Infinity', '-Infinity')
            ELSE average_rating::DOUBLE::DECIMAL(38, 1)::VARCHAR
        END,
        num_votes::VARCHAR
    ]
    FROM current_ratings
    UNION ALL
    SELECT 'title_crew', [
        tconst,
        if(directors = [], ',', array_to_string(directors, ',')),
        if(writers IN ([], ['']), ',', array_to_string(writers, ','))
    ]
    FROM current_crew
    UNION ALL
    SELECT 'name_basics', [
        nconst, primary_name, birth_year::VARCHAR, death_year::VARCHAR,
        if(primary_profession = [], ',', array_to_string(primary_profession, ',')),
        if(known_for_titles IN ([], ['']), ',', array_to_string(known_for_titles, ','))
    ]
    FROM current_people
)
