SELECT
    symbol,
    date_trunc('month', trade_date)::DATE AS month_start,
    arg_min(open_price, trade_date) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    arg_max(close_price, trade_date) AS close_price,
    arg_max(adj_close, trade_date) AS adj_close,
    sum(CASE WHEN volume > 0 THEN volume ELSE 0 END)::BIGINT AS volume,
    count(*) AS trading_days
FROM latest_quotes
WHERE 5 = len([
    price FOR price IN [open_price, high_price, low_price, close_price, adj_close]
    IF isfinite(price) AND price > 0
])
GROUP BY ALL
