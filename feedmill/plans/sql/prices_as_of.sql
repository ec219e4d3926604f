WITH known_then AS (
    SELECT symbol, trade_date, adj_close
    FROM daily_quotes
    WHERE epoch_us(fetched_at) <= epoch_us(TIMESTAMP '2023-04-01')
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, quote_id DESC
    ) = 1
)
SELECT
    symbol,
    trade_date,
    known_then.adj_close,
    latest_quotes.adj_close AS current_adj_close,
    known_then.adj_close IS DISTINCT FROM latest_quotes.adj_close AS is_restated
FROM known_then
JOIN latest_quotes USING (symbol, trade_date)
