-- Each delivery with its members coerced to the raw schema, and whether they all fit.
WITH texts AS (
    SELECT
        *,
        id_json ->> '$' AS id_text,
        CASE coalesce(json_type(history_json), 'NULL')
            WHEN 'NULL' THEN []
            WHEN 'ARRAY' THEN history_json ->> '$[*]'
        END AS history_texts
    FROM payloads
), typed AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(id_text, '^-?\d+$') AS BIGINT) AS id,
        [TRY_CAST(regexp_extract(item, '^-?\d+$') AS BIGINT) FOR item IN history_texts]
            AS edit_history_tweet_ids,
        make_timestamp(epoch_us(TRY_CAST(regexp_extract(
            regexp_replace(created_text, '^(.{16})([Z+-])', '\1:00\2'),
            '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$'
        ) AS TIMESTAMPTZ))) AS created_at
    FROM texts
)
SELECT
    *,
    coalesce(
        object IS NOT NULL
        AND (id_text IS NULL) = (id IS NULL)
        AND (created_text IS NULL) = (created_at IS NULL)
        AND len(history_texts) = list_count(edit_history_tweet_ids),
        false
    ) AS is_valid
FROM typed
