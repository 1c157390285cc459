WITH nv AS (SELECT DISTINCT node_id AS id, label, value FROM nodes),
ka AS (SELECT src, dst, weight FROM arcs WHERE src IN (SELECT id FROM nv) AND dst IN (SELECT id FROM nv)),
va AS (SELECT src, dst, CAST(weight AS BIGINT) AS weight FROM ka WHERE weight IS NOT NULL AND weight >= 0),
srcs AS (SELECT id AS source FROM nv WHERE id BETWEEN 0 AND 15),
m0 AS (SELECT source, source AS id, 0::BIGINT AS cost FROM srcs),
-- for i in 1..39
m{i} AS MATERIALIZED (
  SELECT source, id, min(cost) AS cost FROM (
    SELECT * FROM m{i-1}
    UNION ALL SELECT p.source, a.dst, p.cost + a.weight FROM va a JOIN m{i-1} p ON p.id = a.src)
  GROUP BY source, id),
-- end
m40 AS MATERIALIZED (
  SELECT source, id, min(cost) AS cost FROM (
    SELECT * FROM m39
    UNION ALL SELECT p.source, a.dst, p.cost + a.weight FROM va a JOIN m39 p ON p.id = a.src)
  GROUP BY source, id)
SELECT source, id, cost FROM m40
