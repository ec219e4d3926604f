WITH falls AS (
    SELECT
        *,
        max(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak,
        1 - adj_close / peak AS drawdown
    FROM usable_prices
), troughs AS (
    SELECT
        symbol,
        drawdown AS max_drawdown,
        peak,
        CASE WHEN drawdown > 0 THEN trade_date END AS trough
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, trade_date) = 1
)
SELECT
    symbol,
    max_drawdown,
    min(trade_date) FILTER (trade_date < trough AND adj_close = peak) AS peak_date,
    trough AS trough_date,
    min(trade_date) FILTER (trade_date > trough AND adj_close >= peak) AS recovery_date
FROM troughs
JOIN usable_prices USING (symbol)
GROUP BY ALL
