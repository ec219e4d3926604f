WITH calendar AS (
    SELECT DISTINCT trade_date AS trading_day FROM daily_quotes
), steps AS (
    SELECT
        symbol,
        trade_date,
        lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_date
    FROM usable_prices
)
SELECT
    symbol,
    min(trading_day) AS first_day,
    max(trading_day) AS last_day,
    count(*) AS trading_days
FROM steps
JOIN calendar ON trading_day > trade_date AND trading_day < next_date
GROUP BY symbol, trade_date
