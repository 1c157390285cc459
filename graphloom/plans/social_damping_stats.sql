WITH pe AS (SELECT person_id AS id, name, age FROM persons),
rel AS (SELECT src, dst, relationship FROM relationships),
se AS (SELECT src, dst, lower(trim(relationship, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS relationship FROM rel
  WHERE src IN (SELECT id FROM pe) AND dst IN (SELECT id FROM pe) AND relationship IS NOT NULL),
rs AS (SELECT col0 AS reset FROM (VALUES (1 - 0.70::DOUBLE), (1 - 0.75::DOUBLE), (1 - 0.80::DOUBLE), (1 - 0.85::DOUBLE), (1 - 0.90::DOUBLE), (1 - 0.95::DOUBLE)) t),
od AS (SELECT src, count(*) AS deg FROM se GROUP BY src),
r0 AS (SELECT rs.reset, v.id, 1.0::DOUBLE AS rank FROM pe v, rs),
-- for i in 1..11
r{i} AS MATERIALIZED (
  SELECT b.reset, b.id, b.reset + (1 - b.reset) * coalesce(s.s, 0) AS rank
  FROM r0 b LEFT JOIN (
    SELECT p.reset, e.dst, sum(p.rank / od.deg) AS s
    FROM se e JOIN r{i-1} p ON e.src = p.id JOIN od ON e.src = od.src
    GROUP BY p.reset, e.dst) s ON s.reset = b.reset AND s.dst = b.id),
-- end
sw AS (SELECT round(1 - reset, 2) AS damping, id, pagerank FROM (SELECT reset, id, rank * count(*) OVER (PARTITION BY reset) / sum(rank) OVER (PARTITION BY reset) AS pagerank FROM r11))
SELECT damping, count(*) AS n, avg(pagerank) AS mean, stddev_pop(pagerank / cnt) AS stddev_normalized FROM (SELECT *, count(*) OVER (PARTITION BY damping) AS cnt FROM sw) GROUP BY damping
