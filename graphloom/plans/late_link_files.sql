WITH f AS (SELECT source_file, min(line_id) AS arrival, max(file_time) AS file_time FROM link_lines GROUP BY source_file),
g AS (SELECT *, max(file_time) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM f)
SELECT source_file, file_time, CAST(floor((epoch_us(prev_max) - epoch_us(file_time)) / 1000000) AS BIGINT) AS lateness_seconds
FROM g WHERE file_time < prev_max
