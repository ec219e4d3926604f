SELECT
    make_timestamp(received_us) AS publish_time,
    created_at, edit_history_tweet_ids, id, lang, source, text,
    6 AS member_count
FROM feed_tweets
WHERE list_contains(tokens, 'cloud')
