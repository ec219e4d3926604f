WITH tweets AS (
    SELECT id, created_at, text, regexp_extract(text, '^RT @([A-Za-z0-9_]+): ', 1) AS handle
    FROM raw_tweets
    WHERE id IS NOT NULL AND created_at IS NOT NULL AND text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at, text) = 1
), cascades AS (
    SELECT
        lower(handle) AS handle,
        substr(text, length(handle) + 7) AS body,
        count(*) AS retweet_count,
        min(created_at) AS first_at,
        max(created_at) AS last_at
    FROM tweets
    WHERE handle <> ''
    GROUP BY 1, 2
)
SELECT cascades.*, id AS original_id, created_at AS original_at
FROM cascades
LEFT JOIN tweets ON tweets.handle = '' AND text = body AND created_at <= first_at
QUALIFY row_number() OVER (PARTITION BY cascades.handle, body ORDER BY created_at DESC, id DESC) = 1
