WITH RECURSIVE named AS (
    SELECT id, unnest(list_append(edit_history_tweet_ids, id)) AS version
    FROM tweet_archive
    WHERE id IS NOT NULL
), links AS (
    SELECT id, version FROM named WHERE version IS NOT NULL
    UNION
    SELECT version, id FROM named WHERE version IS NOT NULL
), reached AS (
    SELECT id, id AS origin FROM links
    UNION
    SELECT version, origin FROM reached JOIN links USING (id) WHERE origin < version
), families AS (
    SELECT
        id,
        min(origin) AS family_id,
        count(*) OVER (PARTITION BY min(origin)) AS family_size,
        row_number() OVER (PARTITION BY min(origin) ORDER BY id) AS version_no
    FROM reached
    GROUP BY id
)
SELECT * FROM families SEMI JOIN tweet_archive USING (id)
