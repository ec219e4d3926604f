WITH messages AS (
    SELECT min(epoch_us(publish_time)) AS published_us, min(epoch_us(delivered_at)) AS received_us
    FROM topic_messages
    GROUP BY message_id
), marks AS (
    SELECT
        published_us,
        unnest(range(published_us // 60000000 * 60000000, received_us, 60000000)) AS mark_us
    FROM messages
)
SELECT
    make_timestamp(mark_us) AS minute_mark,
    count(*) AS waiting,
    (mark_us - min(published_us)) // 1000 AS oldest_age_ms
FROM marks
WHERE mark_us >= published_us
GROUP BY mark_us
