-- The count table with UTC times.
SELECT make_timestamp(epoch_us(processing_time)) AS processing_time, source, tweet_count
FROM count_history
