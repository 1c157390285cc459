WITH pe AS (SELECT person_id AS id, name, age FROM persons),
rel AS (SELECT src, dst, relationship FROM relationships),
se AS (SELECT src, dst, lower(trim(relationship, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS relationship FROM rel
  WHERE src IN (SELECT id FROM pe) AND dst IN (SELECT id FROM pe) AND relationship IS NOT NULL)
SELECT se.src, s.name AS src_name, s.age AS src_age, se.dst, d.name AS dst_name, d.age AS dst_age, se.relationship
FROM se JOIN pe s ON s.id = se.src JOIN pe d ON d.id = se.dst
