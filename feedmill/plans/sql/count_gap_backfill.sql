WITH windowed AS (
    SELECT date_trunc('minute', created_at) + INTERVAL 60 SECOND AS window_end, source
    FROM raw_tweets
)
SELECT window_end AS processing_time, source, count(*) AS tweet_count
FROM windowed
JOIN count_gaps ON window_end > gap_start AND window_end <= gap_end - INTERVAL 60 SECOND
GROUP BY ALL
