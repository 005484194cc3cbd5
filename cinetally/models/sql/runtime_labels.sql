SELECT tconst, if(runtime_minutes > 0, runtime_minutes, NULL) AS minutes FROM current_titles
