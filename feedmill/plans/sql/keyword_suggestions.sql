WITH tweets AS (
    SELECT list_distinct(any_value(tokens)) AS tokens
    FROM raw_tweets
    WHERE id IS NOT NULL AND text IS NOT NULL
    GROUP BY id, text
), token_totals AS (
    SELECT token, count(*) AS token_tweets
    FROM (SELECT unnest(tokens) AS token FROM tweets)
    GROUP BY token
), matches AS (
    SELECT rule_id, terms, tokens, count(*) OVER (PARTITION BY rule_id) AS rule_tweets
    FROM tweets
    JOIN keyword_rules ON len(terms) > 0 AND list_has_all(tokens, terms)
), candidates AS (
    SELECT rule_id, token, rule_tweets, count(*) AS together
    FROM (SELECT rule_id, terms, rule_tweets, unnest(tokens) AS token FROM matches)
    WHERE NOT list_contains(terms, token)
    GROUP BY ALL
), scored AS (
    SELECT rule_id, token, together, together / (rule_tweets + token_tweets - together) AS overlap
    FROM candidates
    JOIN token_totals USING (token)
    WHERE together >= 3
)
SELECT
    rule_id,
    row_number() OVER (PARTITION BY rule_id ORDER BY overlap DESC, token)::INT AS place,
    token,
    together,
    overlap
FROM scored
QUALIFY place <= 10
