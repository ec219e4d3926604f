WITH uses AS (
    SELECT
        received_us // 600000000 AS period,
        unnest(regexp_extract_all(lower(text), '#([\p{L}\p{N}_]+)', 1)) AS hashtag,
        id
    FROM feed_tweets
), counts AS (
    SELECT period, hashtag, count(DISTINCT id) AS tweets FROM uses GROUP BY ALL
)
SELECT
    make_timestamp(now.period * 600000000) AS window_start,
    now.hashtag,
    now.tweets AS tweet_count,
    coalesce(earlier.tweets, 0) AS previous_count
FROM counts AS now
LEFT JOIN counts AS earlier ON earlier.hashtag = now.hashtag AND earlier.period = now.period - 1
WHERE tweet_count >= 3 AND tweet_count >= 2 * previous_count
