WITH windowed AS (
    SELECT source, delivered_us, published_us // 60000000 * 60000000 AS start_us
    FROM payloads
    WHERE is_countable
)
SELECT
    make_timestamp(start_us) AS window_start,
    source,
    CASE WHEN delivered_us < start_us + 60000000 THEN 'on_time' ELSE 'late' END AS pane,
    count(*) AS tweet_count
FROM windowed
WHERE delivered_us < start_us + 65000000
GROUP BY ALL
