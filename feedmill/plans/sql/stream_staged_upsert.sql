SELECT "Date", AMZN, GOOGL, MSFT, object_id
FROM accepted_prices
WHERE "Date" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY "Date" ORDER BY updated_at DESC, object_id DESC, record_no DESC
) = 1
