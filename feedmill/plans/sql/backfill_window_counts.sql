SELECT
    make_timestamp(published_us // 60000000 * 60000000) AS window_start,
    source,
    count(*) AS tweet_count,
    count(DISTINCT message_id) AS message_count
FROM payloads
WHERE is_countable
GROUP BY ALL
