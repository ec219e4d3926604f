WITH timed AS (
    SELECT
        is_countable,
        published_us // 60000000 * 60000000 AS start_us,
        delivered_us - start_us - 60000000 AS late_us
    FROM payloads
)
SELECT
    make_timestamp(start_us) AS window_start,
    count(*) AS deliveries,
    count(*) FILTER (NOT is_countable) AS unreadable,
    count(*) FILTER (is_countable AND late_us < 0) AS on_time,
    count(*) FILTER (is_countable AND late_us >= 0 AND late_us < 5000000) AS late_kept,
    count(*) FILTER (is_countable AND late_us >= 5000000) AS dropped,
    max(late_us) FILTER (is_countable AND late_us >= 5000000) // 1000 AS worst_late_ms
FROM timed
GROUP BY start_us
