SELECT * FROM name_basics
QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY line_no DESC) = 1
