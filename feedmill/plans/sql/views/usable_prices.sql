-- Each symbol's finite, positive prices with the return on the one before.
SELECT
    symbol,
    trade_date,
    adj_close,
    adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return
FROM latest_quotes
WHERE isfinite(adj_close) AND adj_close > 0
