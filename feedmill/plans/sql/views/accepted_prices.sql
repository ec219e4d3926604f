-- The typed records of faultless price files.
SELECT
    object_id,
    bucket_name,
    updated_at,
    record_no,
    trade_date AS "Date",
    TRY_CAST(fields[2] AS DOUBLE) AS AMZN,
    TRY_CAST(fields[3] AS DOUBLE) AS GOOGL,
    TRY_CAST(fields[4] AS DOUBLE) AS MSFT
FROM price_files
JOIN price_records USING (object_id)
WHERE status = 'ok' AND record_no > 0
