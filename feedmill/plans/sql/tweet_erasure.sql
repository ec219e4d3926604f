WITH RECURSIVE raw AS (
    SELECT id, list_distinct(list_append(edit_history_tweet_ids, id)) AS named FROM tweet_archive
    UNION ALL
    SELECT id, list_distinct(list_append(edit_history_tweet_ids, id))
    FROM typed_payloads
    WHERE is_valid
), links AS (
    SELECT DISTINCT one, unnest(named) AS other FROM (SELECT unnest(named) AS one, named FROM raw)
), erased AS (
    SELECT tweet_id AS id FROM deletion_notices WHERE tweet_id IS NOT NULL
    UNION
    SELECT other FROM erased JOIN links ON one = id
), remaining AS (
    SELECT raw.id FROM raw ANTI JOIN erased ON erased.id = named[1]
), digit_runs AS (
    -- In hex, the ASCII digit d is the byte 3d.
    SELECT
        delivery_id,
        unnest(string_split(array_to_string([
            if(byte BETWEEN '30' AND '39', byte[2], ' ')
            FOR byte IN regexp_extract_all(hex(payload), '..') IF byte <> '00'
        ], ''), ' ')) AS digits
    FROM topic_messages
    WHERE delivery_id IN (SELECT delivery_id FROM typed_payloads WHERE NOT is_valid)
)
SELECT 'raw' AS table_name, id AS record_id, count(*) AS row_count FROM remaining GROUP BY id
UNION ALL
SELECT DISTINCT 'keyed', id, 1 FROM remaining WHERE id IS NOT NULL
UNION ALL
SELECT 'dead_letter', delivery_id, 1
FROM typed_payloads
WHERE NOT is_valid
    AND delivery_id NOT IN (SELECT delivery_id FROM digit_runs JOIN erased ON digits = id::VARCHAR)
