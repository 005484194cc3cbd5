SELECT * FROM title_basics WHERE runtime_minutes IS NOT NULL AND genres IS NOT NULL
