WITH matches AS (
    SELECT rule_id, id, created_at
    FROM raw_tweets
    JOIN keyword_rules ON len(terms) > 0 AND list_has_all(tokens, terms)
    WHERE id IS NOT NULL AND created_at IS NOT NULL
), totals AS (
    SELECT rule_id, count(DISTINCT id) AS tweets, count(DISTINCT created_at::DATE) AS day_count
    FROM matches
    GROUP BY rule_id
), peaks AS (
    SELECT rule_id, date_trunc('minute', created_at) AS peak_minute, count(DISTINCT id) AS peak
    FROM matches
    GROUP BY rule_id, peak_minute
    QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY peak DESC, peak_minute) = 1
)
SELECT
    rule_id,
    keyword,
    coalesce(tweets, 0) AS tweet_count,
    coalesce(day_count, 0) AS active_days,
    coalesce(peak, 0) AS peak_count,
    peak_minute
FROM stream_rules
LEFT JOIN totals USING (rule_id)
LEFT JOIN peaks USING (rule_id)
