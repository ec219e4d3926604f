WITH mentions AS (
    SELECT id, created_at::DATE AS created_day, unnest(cashtags) AS cashtag
    FROM raw_tweets
    WHERE id IS NOT NULL AND created_at IS NOT NULL
)
SELECT symbol, trade_date, count(DISTINCT id) AS tweet_count, daily_return
FROM mentions
ASOF JOIN usable_prices ON symbol = cashtag AND created_day <= trade_date
GROUP BY ALL
