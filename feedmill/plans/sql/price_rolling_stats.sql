SELECT
    *,
    CASE WHEN count(adj_close) OVER recent = 20 THEN avg(adj_close) OVER recent END AS mean_20,
    CASE WHEN count(daily_return) OVER recent = 20 THEN stddev_samp(daily_return) OVER recent END
        AS volatility_20
FROM usable_prices
WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
