WITH hourly AS (
    SELECT
        source,
        date_trunc('hour', processing_time) AS hour_start,
        sum(tweet_count)::BIGINT AS tweet_count
    FROM written_counts
    GROUP BY ALL
)
SELECT
    *,
    coalesce(sum(tweet_count) OVER (
        PARTITION BY source ORDER BY hour_start
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ), 0)::BIGINT AS previous_total
FROM hourly
QUALIFY hour_start >= min(hour_start) OVER () + INTERVAL 24 HOUR
    AND tweet_count >= 3
    AND tweet_count * 4 > previous_total
