SELECT tconst, unnest(list_distinct(coalesce(directors, []) || coalesce(writers, []))) AS nconst
FROM title_crew
