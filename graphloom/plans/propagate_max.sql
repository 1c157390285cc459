WITH RECURSIVE nv AS (SELECT DISTINCT node_id AS id, label, value FROM nodes),
ka AS (SELECT src, dst, weight FROM arcs WHERE src IN (SELECT id FROM nv) AND dst IN (SELECT id FROM nv)),
va AS (SELECT src, dst, CAST(weight AS BIGINT) AS weight FROM ka WHERE weight IS NOT NULL AND weight >= 0),
pe AS (SELECT DISTINCT src, dst FROM ka WHERE src <> dst),
vals AS (SELECT DISTINCT value FROM nv WHERE value IS NOT NULL),
reach(id, value) AS (
  SELECT id, value FROM nv WHERE value IS NOT NULL
  UNION
  SELECT e.dst, r.value FROM reach r JOIN pe e ON e.src = r.id),
best AS (SELECT id, max(value) AS value FROM reach GROUP BY id)
SELECT nv.id, best.value FROM nv LEFT JOIN best ON best.id = nv.id
