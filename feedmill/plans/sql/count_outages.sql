SELECT
    gap_start,
    gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    count(created_at) AS raw_rows
FROM count_gaps
LEFT JOIN raw_tweets ON created_at >= gap_start AND created_at < gap_end - INTERVAL 60 SECOND
GROUP BY gap_start, gap_end
