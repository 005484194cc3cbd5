SELECT line_no, tconst,
    list_filter(listed, lambda person, place: list_position(listed, person) = place) AS people
FROM (SELECT *, coalesce(directors, []) || coalesce(writers, []) AS listed FROM title_crew)
