-- Pauses of over ten minutes between writes to the count table.
SELECT lag(processing_time) OVER (ORDER BY processing_time) AS gap_start, processing_time AS gap_end
FROM written_counts
QUALIFY gap_end > gap_start + INTERVAL 600 SECOND
