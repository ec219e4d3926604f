WITH members AS (
    SELECT
        delivery_id,
        published_us,
        unnest(member_names) AS member,
        json_type(unnest(member_values)) AS kind,
        generate_subscripts(member_names, 1) AS place_from_end
    FROM payloads
), last_members AS (
    SELECT *
    FROM members
    QUALIFY place_from_end = min(place_from_end) OVER (PARTITION BY delivery_id, member)
)
SELECT
    member,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(kind, 'null'))
    END AS json_type,
    count(*) AS deliveries,
    make_timestamp(min(published_us)) AS first_seen,
    make_timestamp(max(published_us)) AS last_seen,
    member IN ('created_at', 'edit_history_tweet_ids', 'id', 'lang', 'source', 'text') AS in_schema
FROM last_members
GROUP BY ALL
