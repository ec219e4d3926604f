WITH runs (run_no, first_day) AS (VALUES (1, DATE '2023-01-01'), (2, DATE '2023-02-01'))
SELECT
    run_no, 'raw_tweets' AS table_name, created_at::DATE AS report_day, run_no * count(*) AS total
FROM typed_payloads, runs
WHERE is_valid
GROUP BY 1, 3
UNION ALL
SELECT run_no, 'source_counts', make_timestamp(published_us)::DATE, run_no * count(*)
FROM payloads, runs
WHERE is_countable AND delivered_us < published_us // 60000000 * 60000000 + 65000000
GROUP BY 1, 3
UNION ALL
SELECT DISTINCT run_no, 'stock_data_table', trade_date, 1
FROM daily_quotes
JOIN runs ON trade_date >= first_day
WHERE symbol IN ('AMZN', 'GOOGL', 'MSFT') AND trade_date < DATE '2023-04-28'
