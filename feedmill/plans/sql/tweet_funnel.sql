WITH received AS (
    SELECT
        TRY_CAST(regexp_extract(id, '^-?\d+$') AS BIGINT) AS tweet_id,
        min(received_us) AS received_us
    FROM feed_tweets
    WHERE tweet_id IS NOT NULL
    GROUP BY tweet_id
), carried AS (
    SELECT
        id,
        is_valid AND is_countable AS is_usable,
        delivered_us < published_us // 60000000 * 60000000 + 65000000 AS is_in_time
    FROM typed_payloads
)
SELECT
    make_timestamp(received_us // 600000000 * 600000000) AS period_start,
    count(*) AS received,
    count(*) FILTER (tweet_id IN (SELECT id FROM carried)) AS published,
    count(*) FILTER (tweet_id IN (SELECT id FROM carried WHERE is_usable)) AS usable,
    count(*) FILTER (tweet_id IN (SELECT id FROM carried WHERE is_usable AND is_in_time)) AS in_time
FROM received
GROUP BY period_start
