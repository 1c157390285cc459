WITH pe AS (SELECT person_id AS id, name, age FROM persons),
rel AS (SELECT src, dst, relationship FROM relationships),
se AS (SELECT src, dst, lower(trim(relationship, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS relationship FROM rel
  WHERE src IN (SELECT id FROM pe) AND dst IN (SELECT id FROM pe) AND relationship IS NOT NULL)
SELECT p.id AS person_id,
  (SELECT count(*) FROM se WHERE se.dst = p.id AND relationship = 'follow') AS followers,
  (SELECT count(*) FROM se WHERE se.dst = p.id AND relationship = 'friend') AS friended_by FROM pe p
