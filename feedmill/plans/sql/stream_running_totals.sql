SELECT
    source,
    count(*) AS tweet_count,
    make_timestamp(min(published_us)) AS first_published,
    make_timestamp(max(published_us)) AS last_published
FROM payloads
WHERE is_countable
GROUP BY source
