SELECT
    delivery_id,
    message_id,
    make_timestamp(published_us) AS publish_time,
    CASE
        WHEN body IS NULL THEN 'encoding'
        WHEN object IS NULL THEN 'corrupt'
        WHEN NOT is_countable THEN 'missing_source'
        ELSE 'cast'
    END AS reason,
    payload_bytes
FROM typed_payloads
WHERE NOT (is_valid AND is_countable)
