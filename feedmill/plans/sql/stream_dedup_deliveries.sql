SELECT
    message_id,
    delivery_id,
    make_timestamp(epoch_us(publish_time)) AS publish_time,
    make_timestamp(epoch_us(delivered_at)) AS delivered_at,
    octet_length(payload) AS payload_bytes
FROM topic_messages
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY delivered_at, delivery_id) = 1
