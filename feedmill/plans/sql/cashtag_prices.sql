WITH mentions AS (
    SELECT id, symbol, min(created_at) AS created_at
    FROM (SELECT id, created_at, unnest(cashtags) AS symbol FROM raw_tweets)
    WHERE id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT id, mentions.symbol, created_at, trade_date AS price_date, adj_close
FROM mentions
ASOF LEFT JOIN usable_prices
    ON usable_prices.symbol = mentions.symbol AND created_at::DATE > trade_date
