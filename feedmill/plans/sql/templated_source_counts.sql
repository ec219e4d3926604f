WITH windowed AS (
    SELECT
        seconds,
        source,
        delivered_us,
        published_us - published_us % (seconds * 1000000::BIGINT) AS start_us
    FROM payloads, (VALUES (7), (3600)) AS sizes (seconds)
    WHERE is_countable
)
SELECT
    seconds AS window_interval_sec,
    make_timestamp(start_us) AS window_start,
    source,
    count(*) AS tweet_count
FROM windowed
WHERE delivered_us < start_us + (seconds + 5) * 1000000::BIGINT
GROUP BY ALL
