WITH winners AS (
    SELECT * FROM keyword_rules QUALIFY rule_id = max(rule_id) OVER (PARTITION BY added_us)
)
SELECT response_id, make_timestamp(received_us) AS received_at, rule_id, id
FROM feed_tweets
ASOF JOIN winners ON received_us >= added_us
WHERE len(terms) > 0 AND list_has_all(tokens, terms)
