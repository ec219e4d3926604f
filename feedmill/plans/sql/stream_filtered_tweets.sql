SELECT response_id, created_at, edit_history_tweet_ids, id, lang, source, text
FROM feed_tweets
WHERE list_contains(tokens, 'cloud')
