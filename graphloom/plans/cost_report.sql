WITH nv AS (SELECT DISTINCT node_id AS id, label, value FROM nodes),
ka AS (SELECT src, dst, weight FROM arcs WHERE src IN (SELECT id FROM nv) AND dst IN (SELECT id FROM nv)),
va AS (SELECT src, dst, CAST(weight AS BIGINT) AS weight FROM ka WHERE weight IS NOT NULL AND weight >= 0),
c0 AS (SELECT id, CASE WHEN id = 0 THEN 0::BIGINT END AS cost FROM nv),
-- for i in 1..39
c{i} AS MATERIALIZED (
  SELECT c.id, least(c.cost, m.cost) AS cost FROM c{i-1} c LEFT JOIN (
    SELECT a.dst AS id, min(p.cost + a.weight) AS cost FROM va a JOIN c{i-1} p ON p.id = a.src
    WHERE p.cost IS NOT NULL GROUP BY a.dst) m ON m.id = c.id),
-- end
c40 AS MATERIALIZED (
  SELECT c.id, least(c.cost, m.cost) AS cost FROM c39 c LEFT JOIN (
    SELECT a.dst AS id, min(p.cost + a.weight) AS cost FROM va a JOIN c39 p ON p.id = a.src
    WHERE p.cost IS NOT NULL GROUP BY a.dst) m ON m.id = c.id)
SELECT c.id, coalesce(nv.label, CAST(c.id AS VARCHAR)) AS label, c.cost FROM c40 c JOIN nv ON nv.id = c.id
