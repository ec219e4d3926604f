WITH pairs AS (
    SELECT own.symbol, other.symbol AS ticker, own.daily_return AS y, other.daily_return AS x
    FROM usable_prices AS own
    JOIN usable_prices AS other USING (trade_date)
    WHERE other.symbol IN ('AMZN', 'GOOGL', 'MSFT') AND x IS NOT NULL AND y IS NOT NULL
)
SELECT
    symbol,
    ticker,
    count(*) AS shared_days,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta
FROM pairs
GROUP BY symbol, ticker
HAVING shared_days >= 20
