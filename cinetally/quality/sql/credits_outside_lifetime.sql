SELECT tconst, nconst, start_year, birth_year, death_year,
    if(start_year < birth_year, 'before_birth', 'after_death') AS finding
FROM crew_members JOIN current_titles USING (tconst) JOIN current_people USING (nconst)
WHERE start_year < birth_year OR start_year > death_year
