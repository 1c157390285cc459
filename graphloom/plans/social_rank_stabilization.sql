WITH pe AS (SELECT person_id AS id, name, age FROM persons),
rel AS (SELECT src, dst, relationship FROM relationships),
se AS (SELECT src, dst, lower(trim(relationship, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS relationship FROM rel
  WHERE src IN (SELECT id FROM pe) AND dst IN (SELECT id FROM pe) AND relationship IS NOT NULL),
rs AS (SELECT col0 AS reset FROM (VALUES (0.15::DOUBLE)) t),
od AS (SELECT src, count(*) AS deg FROM se GROUP BY src),
r0 AS (SELECT rs.reset, v.id, 1.0::DOUBLE AS rank FROM pe v, rs),
-- for i in 1..19
r{i} AS MATERIALIZED (
  SELECT b.reset, b.id, b.reset + (1 - b.reset) * coalesce(s.s, 0) AS rank
  FROM r0 b LEFT JOIN (
    SELECT p.reset, e.dst, sum(p.rank / od.deg) AS s
    FROM se e JOIN r{i-1} p ON e.src = p.id JOIN od ON e.src = od.src
    GROUP BY p.reset, e.dst) s ON s.reset = b.reset AND s.dst = b.id),
-- end
tops AS (SELECT 1 AS i, id, pagerank, CAST(row_number() OVER (ORDER BY round(pagerank, 9) DESC, id) AS INTEGER) AS position
-- for i in 1..18
  FROM (SELECT reset, id, rank * count(*) OVER (PARTITION BY reset) / sum(rank) OVER (PARTITION BY reset) AS pagerank FROM r{i}) QUALIFY position <= 10
UNION ALL
SELECT {i+1} AS i, id, pagerank, CAST(row_number() OVER (ORDER BY round(pagerank, 9) DESC, id) AS INTEGER) AS position
-- end
  FROM (SELECT reset, id, rank * count(*) OVER (PARTITION BY reset) / sum(rank) OVER (PARTITION BY reset) AS pagerank FROM r19) QUALIFY position <= 10),
lists AS (SELECT i, string_agg(id, chr(1) ORDER BY position) AS ids FROM tops GROUP BY i),
settle AS (SELECT coalesce(min(a.i), 19) AS it, min(a.i) IS NOT NULL AS conv
  FROM lists a JOIN lists b ON b.i = a.i - 1 WHERE a.i >= 2 AND a.ids IS NOT DISTINCT FROM b.ids)
SELECT CAST(settle.it AS INTEGER) AS iterations, settle.conv AS converged, t.position, t.id, v.name AS name, t.pagerank
FROM tops t JOIN settle ON t.i = settle.it JOIN pe v ON v.id = t.id
