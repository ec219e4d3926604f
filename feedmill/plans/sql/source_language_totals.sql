SELECT
    ['source_lang', 'source', 'lang', 'all'][grouping(source, lang) + 1] AS breakdown,
    source,
    lang,
    count(*) AS tweet_count,
    count(DISTINCT id) AS distinct_tweets
FROM tweet_archive
GROUP BY CUBE (source, lang)
