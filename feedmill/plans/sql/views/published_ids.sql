-- The deliveries whose id member is a string or a number, with that id as text.
SELECT id_json ->> '$' AS id, message_id, published_us, delivered_us
FROM payloads
WHERE json_type(id_json) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
