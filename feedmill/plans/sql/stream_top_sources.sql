WITH counts AS (
    SELECT
        make_timestamp(published_us // 600000000 * 600000000) AS window_start,
        source,
        count(DISTINCT message_id) AS message_count
    FROM payloads
    WHERE is_countable AND delivered_us < published_us // 600000000 * 600000000 + 605000000
    GROUP BY ALL
)
SELECT
    window_start,
    row_number() OVER (
        PARTITION BY window_start ORDER BY message_count DESC, source NULLS LAST
    )::INT AS place,
    source,
    message_count
FROM counts
QUALIFY place <= 5
