WITH versions AS (
    SELECT id, created_at, text, unnest(list_append(edit_history_tweet_ids, id)) AS version
    FROM raw_tweets
    WHERE id IS NOT NULL
)
SELECT
    id,
    min(version) AS first_version_id,
    count(DISTINCT version) AS known_versions,
    min(created_at) AS created_at,
    min(text) AS text
FROM versions
WHERE id NOT IN (SELECT version FROM versions WHERE version < id)
GROUP BY id
