WITH counts AS (
    SELECT created_at::DATE AS created_day, lang, hashtag, count(DISTINCT id) AS tweet_count
    FROM (SELECT id, created_at, lang, unnest(hashtags) AS hashtag FROM raw_tweets)
    WHERE id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    created_day,
    lang,
    row_number() OVER (
        PARTITION BY created_day, lang ORDER BY tweet_count DESC, hashtag
    )::INT AS place,
    hashtag,
    tweet_count
FROM counts
QUALIFY place <= 10
