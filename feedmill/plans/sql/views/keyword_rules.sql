-- Each rule with its keyword's tokens.
SELECT
    rule_id,
    keyword,
    epoch_us(added_at) AS added_us,
    regexp_extract_all(lower(keyword), '[\p{L}\p{N}_]+') AS terms
FROM stream_rules
