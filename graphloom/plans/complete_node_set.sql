WITH nv AS (SELECT DISTINCT node_id AS id, label, value FROM nodes),
ka AS (SELECT src, dst, weight FROM arcs WHERE src IN (SELECT id FROM nv) AND dst IN (SELECT id FROM nv)),
va AS (SELECT src, dst, CAST(weight AS BIGINT) AS weight FROM ka WHERE weight IS NOT NULL AND weight >= 0),
ids AS (SELECT src AS id FROM arcs UNION SELECT dst FROM arcs)
SELECT id, label, value, true AS known FROM nv
UNION ALL SELECT id, NULL, NULL, false FROM ids WHERE id NOT IN (SELECT id FROM nv)
