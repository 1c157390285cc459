WITH nv AS (SELECT DISTINCT node_id AS id, label, value FROM nodes),
ka AS (SELECT src, dst, weight FROM arcs WHERE src IN (SELECT id FROM nv) AND dst IN (SELECT id FROM nv)),
va AS (SELECT src, dst, CAST(weight AS BIGINT) AS weight FROM ka WHERE weight IS NOT NULL AND weight >= 0)
SELECT a.src, s.label AS src_label, s.value AS src_value, a.weight, a.dst, d.label AS dst_label, d.value AS dst_value
FROM ka a JOIN nv s ON s.id = a.src JOIN nv d ON d.id = a.dst
