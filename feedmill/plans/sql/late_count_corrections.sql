WITH judged AS (
    SELECT
        source,
        published_us // 60000000 * 60000000 AS window_us,
        delivered_us >= window_us + 65000000 AS is_dropped
    FROM payloads
    WHERE is_countable
)
SELECT make_timestamp(window_us) AS window_start, source, count(*) AS tweet_count
FROM judged
WHERE is_dropped
GROUP BY window_us, source
