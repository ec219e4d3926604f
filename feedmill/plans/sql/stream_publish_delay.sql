SELECT response_id, feed_tweets.id, message_id, (published_us - received_us) // 1000 AS delay_ms
FROM feed_tweets
LEFT JOIN published_ids
    ON published_ids.id = feed_tweets.id
    AND published_us BETWEEN received_us AND received_us + 120000000
    AND delivered_us BETWEEN received_us AND received_us + 120000000
WHERE feed_tweets.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY published_us, message_id) = 1
