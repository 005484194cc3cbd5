SELECT name, count(DISTINCT tconst)::INTEGER AS title_count FROM named_credits GROUP BY name
