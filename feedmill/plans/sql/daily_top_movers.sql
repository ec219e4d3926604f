SELECT
    trade_date,
    CASE WHEN daily_return > 0 THEN 'gain' ELSE 'loss' END AS side,
    row_number() OVER (
        PARTITION BY trade_date, side ORDER BY abs(daily_return) DESC, symbol
    )::INT AS place,
    symbol,
    daily_return
FROM usable_prices
WHERE daily_return <> 0
QUALIFY place <= 5
