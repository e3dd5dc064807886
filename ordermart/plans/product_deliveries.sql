-- List price and availability of every catalogue delivery with a product id
-- (DuckDB dialect), the input of the product history statements.
WITH parsed AS (
    SELECT _loaded_at, data,
           CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc
    FROM raw_products
)
SELECT trim(json_extract_string(doc, '$.product_id'), ' ') AS product_id,
       TRY_CAST(json_extract_string(doc, '$.pricing.list_price') AS FLOAT) AS list_price,
       coalesce(lower(json_extract_string(doc, '$.is_available')) IN ('1', 'yes', 'true'), false)
           AS is_available,
       _loaded_at, data
FROM parsed
WHERE trim(json_extract_string(doc, '$.product_id'), ' ') IS NOT NULL
