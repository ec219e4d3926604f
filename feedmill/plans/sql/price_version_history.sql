WITH downloads AS (
    SELECT symbol, trade_date, adj_close, make_timestamp(epoch_us(fetched_at)) AS valid_from
    FROM daily_quotes
    QUALIFY quote_id = max(quote_id) OVER (PARTITION BY symbol, trade_date, fetched_at)
), changes AS (
    SELECT *
    FROM downloads
    WINDOW history AS (PARTITION BY symbol, trade_date ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1 OR adj_close IS DISTINCT FROM lag(adj_close) OVER history
)
SELECT
    symbol,
    trade_date,
    (row_number() OVER history)::INT AS version_no,
    adj_close,
    valid_from,
    lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY symbol, trade_date ORDER BY valid_from)
