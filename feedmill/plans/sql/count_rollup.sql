WITH sums AS (
    SELECT
        grain,
        date_trunc(grain, processing_time)::TIMESTAMP AS period_start,
        source,
        sum(tweet_count)::BIGINT AS tweet_count
    FROM written_counts, (VALUES ('hour'), ('day')) AS grains (grain)
    GROUP BY ALL
)
SELECT *, tweet_count / nullif(sum(tweet_count) OVER (PARTITION BY grain, period_start), 0) AS share
FROM sums
