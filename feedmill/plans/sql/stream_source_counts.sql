SELECT
    make_timestamp(published_us // 60000000 * 60000000) AS window_start,
    window_start + INTERVAL 60 SECOND AS window_end,
    source,
    count(*) AS tweet_count
FROM payloads
WHERE is_countable AND delivered_us < published_us // 60000000 * 60000000 + 65000000
GROUP BY window_start, source
