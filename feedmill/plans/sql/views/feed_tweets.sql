-- Each feed response with its tweet's members and tokens.
SELECT
    response_id,
    epoch_us(received_at) AS received_us,
    data.created_at,
    data.edit_history_tweet_ids,
    data.id,
    data.lang,
    data.source,
    data.text,
    regexp_extract_all(lower(data.text), '[\p{L}\p{N}_]+') AS tokens
FROM feed_responses
