WITH spans AS (
    SELECT
        symbol,
        adj_close,
        trade_date AS price_date,
        coalesce(lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) - 1, trade_date)
            AS last_day
    FROM usable_prices
)
SELECT symbol, trade_date, adj_close, price_date, price_date < trade_date AS is_filled
FROM spans
JOIN (SELECT DISTINCT trade_date FROM daily_quotes) ON trade_date BETWEEN price_date AND last_day
