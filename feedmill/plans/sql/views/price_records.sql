-- The records of staged price files as lists of unquoted fields. Record 0 is the header.
WITH files AS (
    SELECT
        object_id,
        regexp_extract_all(replace(body, chr(13) || chr(10), chr(10)),
            '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*'
        ).list_filter(lambda record: record <> '') AS records
    FROM staged_objects
    WHERE starts_with(bucket_name, 'the_demo_') AND object_name = 'stock_data.csv'
), numbered AS (
    SELECT object_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
    FROM files
), split AS (
    SELECT
        object_id,
        record_no,
        [
            CASE
                WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"')
                ELSE field
            END
            FOR field IN regexp_extract_all(',' || record, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
        ] AS fields
    FROM numbered
)
SELECT
    *,
    TRY_CAST(regexp_extract(fields[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS trade_date,
    len(fields) = 4
        AND (fields[1] = '' OR trade_date IS NOT NULL)
        AND list_bool_and([
            regexp_full_match(field, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            FOR field IN fields[2:]
        ]) AS is_good
FROM split
