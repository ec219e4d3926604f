WITH grown AS (
    SELECT created_at, id, true AS is_old FROM raw_tweets
    UNION ALL
    SELECT created_at, id, false FROM typed_payloads WHERE is_valid
)
SELECT
    created_at::DATE AS created_day,
    count(*) FILTER (is_old) AS rows_before,
    count(*) AS rows_after,
    count(DISTINCT id) AS distinct_ids
FROM grown
GROUP BY ALL
