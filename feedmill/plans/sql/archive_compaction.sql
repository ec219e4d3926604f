WITH distinct_rows AS (
    SELECT created_at, edit_history_tweet_ids, id, lang, source, text, count(*) AS copies
    FROM raw_tweets
    GROUP BY ALL
), ids AS (
    SELECT created_at::DATE AS created_day, id, sum(copies) AS copies, count(*) AS kept
    FROM distinct_rows
    GROUP BY ALL
)
SELECT
    created_day,
    sum(copies)::BIGINT AS rows_before,
    sum(kept)::BIGINT AS rows_after,
    count(id) FILTER (kept > 1) AS conflicting_ids
FROM ids
GROUP BY created_day
