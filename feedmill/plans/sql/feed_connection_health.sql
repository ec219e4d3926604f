WITH responses AS (
    SELECT
        connection_id,
        epoch_us(received_at) AS received_us,
        data IS NOT NULL AS has_tweet,
        coalesce(len(errors), 0) > 0 AS has_error,
        received_us - lag(received_us) OVER (
            PARTITION BY connection_id, has_tweet ORDER BY received_us
        ) AS pause_us
    FROM feed_responses
)
SELECT
    connection_id,
    make_timestamp(min(received_us)) AS first_seen,
    make_timestamp(max(received_us)) AS last_seen,
    count(*) FILTER (has_tweet) AS tweets,
    count(*) FILTER (has_error) AS error_responses,
    count(*) FILTER (NOT has_tweet AND NOT has_error) AS keep_alives,
    max(pause_us) FILTER (has_tweet) // 1000 AS longest_silence_ms
FROM responses
GROUP BY connection_id
