WITH counted AS (
    SELECT (processing_time - INTERVAL 60 SECOND)::DATE AS report_day, source, tweet_count
    FROM written_counts
), both_sides AS (
    SELECT report_day, source, tweet_count, 0 AS raw_row FROM counted
    UNION ALL
    SELECT created_at::DATE, source, 0, 1 FROM raw_tweets
)
SELECT
    report_day,
    source,
    sum(tweet_count)::BIGINT AS counted,
    sum(raw_row)::BIGINT AS raw_rows,
    sum(tweet_count - raw_row)::BIGINT AS difference
FROM both_sides
WHERE report_day >= (SELECT min(report_day) FROM counted)
    AND report_day <= (SELECT max(report_day) FROM counted)
GROUP BY ALL
