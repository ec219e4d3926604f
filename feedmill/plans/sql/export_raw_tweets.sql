SELECT created_at, edit_history_tweet_ids, id, lang, source, text
FROM typed_payloads
WHERE is_valid
