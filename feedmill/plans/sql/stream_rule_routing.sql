SELECT rule_id, response_id, id, source
FROM feed_tweets
JOIN keyword_rules ON len(terms) > 0 AND list_has_all(tokens, terms)
