-- The latest quote of each symbol and day.
SELECT *
FROM daily_quotes
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, quote_id DESC
) = 1
