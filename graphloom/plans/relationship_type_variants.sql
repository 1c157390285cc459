SELECT relationship AS stored, lower(trim(relationship, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS normalised, count(*) AS rows FROM relationships GROUP BY relationship
