SELECT
    trade_date AS "Date",
    max(adj_close) FILTER (symbol = 'AMZN') AS AMZN,
    max(adj_close) FILTER (symbol = 'GOOGL') AS GOOGL,
    max(adj_close) FILTER (symbol = 'MSFT') AS MSFT
FROM latest_quotes
WHERE symbol IN ('AMZN', 'GOOGL', 'MSFT')
    AND trade_date >= DATE '2023-01-01'
    AND trade_date < DATE '2023-04-28'
GROUP BY trade_date
