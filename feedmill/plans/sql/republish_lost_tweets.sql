SELECT
    id,
    count(*) OVER (PARTITION BY id) AS responses,
    response_id,
    make_timestamp(received_us) AS received_at,
    source
FROM feed_tweets
ANTI JOIN published_ids USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_us, response_id) = 1
