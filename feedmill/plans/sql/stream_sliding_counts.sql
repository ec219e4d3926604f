WITH windowed AS (
    SELECT
        source,
        delivered_us,
        (published_us // 60000000 - unnest(range(5))) * 60000000 AS start_us
    FROM payloads
    WHERE is_countable
)
SELECT make_timestamp(start_us) AS window_start, source, count(*) AS tweet_count
FROM windowed
WHERE delivered_us < start_us + 305000000
GROUP BY ALL
