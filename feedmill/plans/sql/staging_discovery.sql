SELECT
    bucket_name,
    count(*) AS object_count,
    sum(strlen(body))::BIGINT AS total_bytes,
    make_timestamp(epoch_us(max(updated_at))) AS last_updated,
    bool_or(object_name = 'stock_data.csv') AS has_price_file,
    bucket_name = min(bucket_name) OVER () AS is_first
FROM staged_objects
WHERE starts_with(bucket_name, 'the_demo_')
GROUP BY bucket_name
