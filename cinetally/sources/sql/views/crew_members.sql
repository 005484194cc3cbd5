SELECT DISTINCT tconst, nconst FROM role_credits
