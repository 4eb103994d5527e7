-- One quote row per top-level key of each keyed quote file that parses as a
-- JSON object. Bare NaN literals are quoted first so DuckDB can read them.
WITH fixed AS (
    SELECT file_id, run_date, replace(body, 'NaN', '"NaN"') AS b FROM keyed_quote_files
),
valid AS (
    SELECT * FROM fixed WHERE coalesce(try(json_type(b) = 'OBJECT'), false)
),
entries AS (
    SELECT file_id, run_date, ticker,
           json_extract(b, '$."' || replace(ticker, '"', '\"') || '"') AS q
    FROM (SELECT file_id, run_date, b, unnest(json_keys(b)) AS ticker FROM valid)
)
SELECT file_id, run_date, ticker,
       CAST(json_extract_string(q, '$.Open') AS DOUBLE) AS open,
       CAST(json_extract_string(q, '$.High') AS DOUBLE) AS high,
       CAST(json_extract_string(q, '$.Low') AS DOUBLE) AS low,
       CAST(json_extract_string(q, '$.Close') AS DOUBLE) AS close,
       CAST(json_extract_string(q, '$.Volume') AS DOUBLE) AS volume,
       CAST(json_extract_string(q, '$.Dividends') AS DOUBLE) AS dividends,
       CAST(json_extract_string(q, '$."Stock Splits"') AS DOUBLE) AS stock_splits,
       json_extract_string(q, '$.extracted_date') AS extracted_date
FROM entries
