WITH pe AS (SELECT person_id AS id, name, age FROM persons),
rel AS (SELECT src, dst, relationship FROM relationships),
se AS (SELECT src, dst, lower(trim(relationship, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS relationship FROM rel
  WHERE src IN (SELECT id FROM pe) AND dst IN (SELECT id FROM pe) AND relationship IS NOT NULL)
SELECT src, dst, relationship, CASE WHEN src NOT IN (SELECT id FROM pe) THEN 'unknown_src'
  WHEN dst NOT IN (SELECT id FROM pe) THEN 'unknown_dst' ELSE 'null_type' END AS reason
FROM rel WHERE src NOT IN (SELECT id FROM pe) OR dst NOT IN (SELECT id FROM pe) OR relationship IS NULL
