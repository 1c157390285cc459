WITH nv AS (SELECT DISTINCT node_id AS id, label, value FROM nodes),
ka AS (SELECT src, dst, weight FROM arcs WHERE src IN (SELECT id FROM nv) AND dst IN (SELECT id FROM nv)),
va AS (SELECT src, dst, CAST(weight AS BIGINT) AS weight FROM ka WHERE weight IS NOT NULL AND weight >= 0),
pe AS (SELECT DISTINCT src, dst FROM ka),
v0 AS (SELECT id, value FROM nv),
-- for i in 1..39
v{i} AS MATERIALIZED (
  SELECT v.id, CASE WHEN m.value IS NULL THEN v.value WHEN v.value IS NULL THEN m.value ELSE greatest(v.value, m.value) END AS value
  FROM v{i-1} v LEFT JOIN (SELECT e.dst AS id, max(p.value) AS value FROM pe e JOIN v{i-1} p ON p.id = e.src GROUP BY e.dst) m ON m.id = v.id),
-- end
v40 AS MATERIALIZED (
  SELECT v.id, CASE WHEN m.value IS NULL THEN v.value WHEN v.value IS NULL THEN m.value ELSE greatest(v.value, m.value) END AS value
  FROM v39 v LEFT JOIN (SELECT e.dst AS id, max(p.value) AS value FROM pe e JOIN v39 p ON p.id = e.src GROUP BY e.dst) m ON m.id = v.id)
SELECT CAST((SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v1 a JOIN v0 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v2 a JOIN v1 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v3 a JOIN v2 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v4 a JOIN v3 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v5 a JOIN v4 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v6 a JOIN v5 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v7 a JOIN v6 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v8 a JOIN v7 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v9 a JOIN v8 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v10 a JOIN v9 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v11 a JOIN v10 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v12 a JOIN v11 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v13 a JOIN v12 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v14 a JOIN v13 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v15 a JOIN v14 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v16 a JOIN v15 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v17 a JOIN v16 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v18 a JOIN v17 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v19 a JOIN v18 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v20 a JOIN v19 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v21 a JOIN v20 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v22 a JOIN v21 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v23 a JOIN v22 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v24 a JOIN v23 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v25 a JOIN v24 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v26 a JOIN v25 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v27 a JOIN v26 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v28 a JOIN v27 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v29 a JOIN v28 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v30 a JOIN v29 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v31 a JOIN v30 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v32 a JOIN v31 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v33 a JOIN v32 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v34 a JOIN v33 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v35 a JOIN v34 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v36 a JOIN v35 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v37 a JOIN v36 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v38 a JOIN v37 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v39 a JOIN v38 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) + (SELECT CASE WHEN count(*) > 0 THEN 1 ELSE 0 END FROM v40 a JOIN v39 b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) AS INTEGER) AS rounds,
  (SELECT count(*) FROM v40 a JOIN nv b ON a.id = b.id WHERE a.value IS DISTINCT FROM b.value) AS changed
