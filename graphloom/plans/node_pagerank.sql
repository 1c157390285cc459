WITH nv AS (SELECT DISTINCT node_id AS id, label, value FROM nodes),
ka AS (SELECT src, dst, weight FROM arcs WHERE src IN (SELECT id FROM nv) AND dst IN (SELECT id FROM nv)),
va AS (SELECT src, dst, CAST(weight AS BIGINT) AS weight FROM ka WHERE weight IS NOT NULL AND weight >= 0),
rs AS (SELECT col0 AS reset FROM (VALUES (0.15::DOUBLE)) t),
od AS (SELECT src, count(*) AS deg FROM ka GROUP BY src),
r0 AS (SELECT rs.reset, v.id, 1.0::DOUBLE AS rank FROM nv v, rs),
-- for i in 1..11
r{i} AS MATERIALIZED (
  SELECT b.reset, b.id, b.reset + (1 - b.reset) * coalesce(s.s, 0) AS rank
  FROM r0 b LEFT JOIN (
    SELECT p.reset, e.dst, sum(p.rank / od.deg) AS s
    FROM ka e JOIN r{i-1} p ON e.src = p.id JOIN od ON e.src = od.src
    GROUP BY p.reset, e.dst) s ON s.reset = b.reset AND s.dst = b.id),
-- end
sc AS (SELECT reset, id, rank * count(*) OVER (PARTITION BY reset) / sum(rank) OVER (PARTITION BY reset) AS pagerank FROM r11)
SELECT id, pagerank FROM sc
