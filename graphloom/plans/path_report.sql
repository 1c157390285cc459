WITH nv AS (SELECT DISTINCT node_id AS id, label, value FROM nodes),
ka AS (SELECT src, dst, weight FROM arcs WHERE src IN (SELECT id FROM nv) AND dst IN (SELECT id FROM nv)),
va AS (SELECT src, dst, CAST(weight AS BIGINT) AS weight FROM ka WHERE weight IS NOT NULL AND weight >= 0),
p0 AS (SELECT id, CASE WHEN id = 0 THEN 0::BIGINT END AS cost, CASE WHEN id = 0 THEN 0 END AS hops, CASE WHEN id = 0 THEN [id] END AS path FROM nv),
-- for i in 1..40
p{i} AS MATERIALIZED (
  SELECT id, cost, hops, path FROM (
    SELECT * , row_number() OVER (PARTITION BY id ORDER BY cost IS NULL, cost, hops, path) AS rn FROM (
      SELECT id, cost, hops, path FROM p{i-1}
      UNION ALL
      SELECT a.dst, p.cost + a.weight, p.hops + 1, list_append(p.path, a.dst)
      FROM va a JOIN p{i-1} p ON p.id = a.src WHERE p.cost IS NOT NULL AND NOT list_contains(p.path, a.dst))) WHERE rn = 1),
-- end
lab AS (SELECT id, coalesce(label, CAST(id AS VARCHAR)) AS display FROM nv),
steps AS (SELECT p.id AS target, u.pos, u.vid FROM p40 p, unnest(p.path) WITH ORDINALITY AS u(vid, pos) WHERE p.path IS NOT NULL),
routes AS (SELECT s.target, '[' || string_agg(l.display, ',' ORDER BY s.pos) || ']' AS route FROM steps s JOIN lab l ON l.id = s.vid GROUP BY s.target)
SELECT p.id, (SELECT display FROM lab WHERE id = 0) AS source_label, l.display AS target_label, r.route, p.cost
FROM p40 p JOIN lab l ON l.id = p.id LEFT JOIN routes r ON r.target = p.id
