-- Each delivery with its JSON object, if it is one, and the last value of each tweet member.
WITH texts AS (
    SELECT
        delivery_id,
        message_id,
        epoch_us(publish_time) AS published_us,
        epoch_us(delivered_at) AS delivered_us,
        octet_length(payload) AS payload_bytes,
        try(decode(payload)) AS body
    FROM topic_messages
), objects AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS object
    FROM texts
), members AS (
    SELECT
        *,
        list_reverse(json_keys(object)) AS member_names,
        list_reverse(json_extract(object, '$.*')) AS member_values
    FROM objects
)
SELECT
    *,
    coalesce(list_contains(member_names, 'source'), false) AS is_countable,
    member_values[list_position(member_names, 'id')] AS id_json,
    member_values[list_position(member_names, 'edit_history_tweet_ids')] AS history_json,
    member_values[list_position(member_names, 'created_at')] ->> '$' AS created_text,
    member_values[list_position(member_names, 'lang')] ->> '$' AS lang,
    member_values[list_position(member_names, 'source')] ->> '$' AS source,
    member_values[list_position(member_names, 'text')] ->> '$' AS text
FROM members
