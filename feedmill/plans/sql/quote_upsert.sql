WITH loads AS (
    SELECT
        symbol,
        trade_date,
        CASE
            WHEN max(fetched_at) < TIMESTAMPTZ '2023-04-01 00:00:00+00' THEN 'kept'
            WHEN min(fetched_at) < TIMESTAMPTZ '2023-04-01 00:00:00+00' THEN 'updated'
            ELSE 'inserted'
        END AS outcome
    FROM daily_quotes
    GROUP BY symbol, trade_date
)
SELECT
    symbol, trade_date, quote_id, adj_close, volume,
    make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    outcome
FROM latest_quotes
JOIN loads USING (symbol, trade_date)
