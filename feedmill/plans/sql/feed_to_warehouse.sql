WITH published AS (
    SELECT
        source,
        received_us // 60000000 AS minute,
        [
            TRY_CAST(regexp_extract(item, '^-?\d+$') AS BIGINT)
            FOR item IN list_append(coalesce(edit_history_tweet_ids, []), coalesce(id, '0'))
        ] AS ids,
        created_at IS NULL OR TRY_CAST(regexp_extract(
            created_at, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$'
        ) AS TIMESTAMPTZ) IS NOT NULL AS time_fits
    FROM feed_tweets
    WHERE list_contains(tokens, 'cloud')
), windows AS (
    SELECT
        source,
        count(*) AS tweets,
        count(*) FILTER (time_fits AND len(ids) = list_count(ids)) AS valid
    FROM published
    GROUP BY source, minute
)
SELECT
    source,
    sum(valid)::BIGINT AS raw_rows,
    sum(tweets)::BIGINT AS tweet_count,
    count(*) AS window_count,
    max(tweets) AS peak_count
FROM windows
GROUP BY source
