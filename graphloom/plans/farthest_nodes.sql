WITH nv AS (SELECT DISTINCT node_id AS id, label, value FROM nodes),
ka AS (SELECT src, dst, weight FROM arcs WHERE src IN (SELECT id FROM nv) AND dst IN (SELECT id FROM nv)),
va AS (SELECT src, dst, CAST(weight AS BIGINT) AS weight FROM ka WHERE weight IS NOT NULL AND weight >= 0),
p0 AS (SELECT id, CASE WHEN id = 0 THEN 0::BIGINT END AS cost, CASE WHEN id = 0 THEN 0 END AS hops, CASE WHEN id = 0 THEN [id] END AS path FROM nv),
-- for i in 1..39
p{i} AS MATERIALIZED (
  SELECT id, cost, hops, path FROM (
    SELECT * , row_number() OVER (PARTITION BY id ORDER BY cost IS NULL, cost, hops, path) AS rn FROM (
      SELECT id, cost, hops, path FROM p{i-1}
      UNION ALL
      SELECT a.dst, p.cost + a.weight, p.hops + 1, list_append(p.path, a.dst)
      FROM va a JOIN p{i-1} p ON p.id = a.src WHERE p.cost IS NOT NULL AND NOT list_contains(p.path, a.dst))) WHERE rn = 1),
-- end
p40 AS MATERIALIZED (
  SELECT id, cost, hops, path FROM (
    SELECT * , row_number() OVER (PARTITION BY id ORDER BY cost IS NULL, cost, hops, path) AS rn FROM (
      SELECT id, cost, hops, path FROM p39
      UNION ALL
      SELECT a.dst, p.cost + a.weight, p.hops + 1, list_append(p.path, a.dst)
      FROM va a JOIN p39 p ON p.id = a.src WHERE p.cost IS NOT NULL AND NOT list_contains(p.path, a.dst))) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY cost DESC, hops DESC, id) AS INTEGER) AS position, id, cost, CAST(hops AS INTEGER) AS hops
FROM p40 WHERE cost IS NOT NULL ORDER BY cost DESC, hops DESC, id LIMIT 10
