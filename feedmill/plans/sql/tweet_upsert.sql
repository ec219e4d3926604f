WITH delivered AS (
    SELECT created_at, edit_history_tweet_ids, id, lang, source, text
    FROM typed_payloads
    WHERE is_valid AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_us DESC, delivery_id DESC) = 1
), archived AS (
    SELECT created_at, edit_history_tweet_ids, id, lang, source, text
    FROM raw_tweets
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY created_at, lang, source, text, edit_history_tweet_ids
    ) = 1
)
SELECT *, CASE WHEN id IN (SELECT id FROM archived) THEN 'updated' ELSE 'inserted' END AS outcome
FROM delivered
UNION ALL
SELECT *, 'kept' FROM archived ANTI JOIN delivered USING (id)
