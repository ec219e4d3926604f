-- The verdict on each staged price file.
SELECT
    object_id,
    bucket_name,
    updated_at,
    count(*) FILTER (record_no > 0) AS record_count,
    count(*) FILTER (record_no > 0 AND NOT is_good) AS bad_records,
    min(record_no) FILTER (record_no > 0 AND NOT is_good) AS first_bad_record,
    CASE
        WHEN count(record_no) = 0 THEN 'empty'
        WHEN arg_min(fields, record_no) <> ['Date', 'AMZN', 'GOOGL', 'MSFT'] THEN 'header_mismatch'
        WHEN bad_records > 0 THEN 'bad_records'
        ELSE 'ok'
    END AS status
FROM staged_objects
LEFT JOIN price_records USING (object_id)
WHERE starts_with(bucket_name, 'the_demo_') AND object_name = 'stock_data.csv'
GROUP BY object_id, bucket_name, updated_at
