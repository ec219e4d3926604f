WITH instants AS (
    SELECT
        source,
        published_us,
        count(*) AS tweets,
        published_us - lag(published_us) OVER (PARTITION BY source ORDER BY published_us)
            AS pause_us
    FROM payloads
    WHERE is_countable AND delivered_us < published_us + 300000000
    GROUP BY source, published_us
), numbered AS (
    SELECT
        *,
        count(*) FILTER (pause_us > 60000000) OVER (PARTITION BY source ORDER BY published_us)
            AS burst
    FROM instants
)
SELECT
    source,
    make_timestamp(min(published_us)) AS session_start,
    make_timestamp(max(published_us)) AS session_last,
    sum(tweets)::BIGINT AS tweet_count
FROM numbered
GROUP BY source, burst
