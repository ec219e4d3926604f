-- The raw table with UTC times, tokens and tags.
SELECT
    * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at),
    regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS tokens,
    list_distinct(regexp_extract_all(lower(text), '#([\p{L}\p{N}_]+)', 1)) AS hashtags,
    [upper(tag) FOR tag IN regexp_extract_all(text, '\$([A-Za-z]+)', 1)] AS cashtags
FROM tweet_archive
