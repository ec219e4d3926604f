WITH cells AS (
    SELECT
        object_id,
        record.record_no,
        record.trade_date,
        unnest(header.fields[2:]) AS symbol,
        unnest(record.fields[2:]) AS cell
    FROM price_records AS header
    JOIN price_records AS record USING (object_id)
    WHERE header.record_no = 0
        AND header.fields[1] = 'Date'
        AND record.trade_date IS NOT NULL
        AND len(record.fields) = len(header.fields)
)
SELECT object_id, record_no, trade_date, symbol, TRY_CAST(cell AS DOUBLE) AS adj_close
FROM cells
WHERE regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
