WITH checked AS (
    SELECT
        *,
        [price FOR price IN [open_price, high_price, low_price, close_price] IF isfinite(price)]
            AS bar,
        bar || [price FOR price IN [adj_close] IF isfinite(price)] AS finite_prices
    FROM daily_quotes
), findings AS (
    SELECT
        quote_id,
        unnest([
            CASE WHEN len(finite_prices) < 5 THEN 'missing_price' END,
            CASE WHEN list_min(finite_prices) <= 0 THEN 'not_positive' END,
            CASE
                WHEN len(bar) = 4 AND least(open_price, close_price) < low_price THEN 'bad_range'
                WHEN len(bar) = 4 AND greatest(open_price, close_price) > high_price
                    THEN 'bad_range'
            END,
            CASE WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END,
            CASE WHEN symbol = '' OR regexp_matches(symbol, '[a-z ]') THEN 'bad_symbol' END
        ]) AS problem,
        symbol,
        trade_date
    FROM checked
)
SELECT * FROM findings WHERE problem IS NOT NULL
