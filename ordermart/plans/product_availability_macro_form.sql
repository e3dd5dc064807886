-- Both availability rules per staged product (DuckDB dialect).
WITH parsed AS (
    SELECT _loaded_at, data,
           CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc
    FROM raw_products
),
latest AS (
    SELECT trim(json_extract_string(doc, '$.product_id'), ' ') AS product_id,
           json_extract_string(doc, '$.is_available') AS raw_is_available
    FROM parsed
    QUALIFY row_number() OVER (PARTITION BY trim(json_extract_string(doc, '$.product_id'), ' ')
                               ORDER BY _loaded_at DESC, data DESC) = 1
)
SELECT product_id, raw_is_available,
       coalesce(lower(raw_is_available) IN ('1', 'yes', 'true'), false) AS model_flag,
       coalesce(lower(trim(raw_is_available, ' ')) IN ('true', '1', 'yes', 'y'), false)
           AS macro_flag,
       coalesce(lower(raw_is_available) IN ('1', 'yes', 'true'), false)
           != coalesce(lower(trim(raw_is_available, ' ')) IN ('true', '1', 'yes', 'y'), false)
           AS differs
FROM latest
