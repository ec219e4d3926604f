WITH marked AS (
    SELECT
        (epoch_us(publish_time) // 60000000 + 1) * 60000000 AS end_us,
        max(epoch_us(publish_time)) OVER (
            ORDER BY epoch_us(delivered_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS watermark_us
    FROM topic_messages
)
SELECT
    lateness_sec,
    count(end_us) AS lost,
    count(DISTINCT end_us) AS windows_hit,
    count(end_us) / (SELECT nullif(count(*), 0) FROM topic_messages) AS lost_share
FROM (VALUES (0), (5), (30), (120), (600), (3600)) AS choices (lateness_sec)
LEFT JOIN marked ON watermark_us - end_us >= lateness_sec * 1000000::BIGINT
GROUP BY lateness_sec
