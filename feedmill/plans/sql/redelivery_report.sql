WITH messages AS (
    SELECT
        epoch_us(min(publish_time)) AS published_us,
        count(*) AS deliveries,
        count(DISTINCT payload) AS spellings,
        (epoch_us(max(delivered_at)) - epoch_us(min(delivered_at))) // 1000 AS span_ms
    FROM topic_messages
    GROUP BY message_id
)
SELECT
    make_timestamp(published_us // 600000000 * 600000000) AS window_start,
    count(*) AS messages,
    count(*) FILTER (deliveries > 1) AS redelivered,
    sum(deliveries - 1)::BIGINT AS extra_deliveries,
    count(*) FILTER (spellings > 1) AS altered,
    max(span_ms) FILTER (deliveries > 1) AS longest_span_ms
FROM messages
GROUP BY window_start
