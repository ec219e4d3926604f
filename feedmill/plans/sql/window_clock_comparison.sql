WITH minutes AS (
    SELECT
        date_trunc('minute', make_timestamp(published_us)) AS published,
        date_trunc('minute', created_at) AS created,
        unnest(list_distinct([published, created])) AS window_start
    FROM typed_payloads
    WHERE created_at IS NOT NULL
)
SELECT
    window_start,
    count(*) FILTER (window_start = published) AS by_publish,
    count(*) FILTER (window_start = created) AS by_created,
    count(*) FILTER (published = created) AS by_both
FROM minutes
GROUP BY window_start
