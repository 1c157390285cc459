WITH nv AS (SELECT DISTINCT node_id AS id, label, value FROM nodes),
ka AS (SELECT src, dst, weight FROM arcs WHERE src IN (SELECT id FROM nv) AND dst IN (SELECT id FROM nv)),
va AS (SELECT src, dst, CAST(weight AS BIGINT) AS weight FROM ka WHERE weight IS NOT NULL AND weight >= 0)
SELECT a.dst AS id, CAST(sum(a.weight) AS BIGINT) AS msg FROM ka a JOIN nv s ON s.id = a.src
WHERE s.value IS NOT NULL AND a.weight IS NOT NULL GROUP BY a.dst
