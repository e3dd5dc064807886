-- Every catalogue delivery's fields as JSON text (DuckDB dialect).
WITH p AS (
    SELECT _loaded_at,
           CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc
    FROM raw_products
)
SELECT trim(json_extract_string(doc, '$.product_id'), ' ') AS product_id,
       json_extract_string(doc, '$.name') AS raw_name,
       json_extract_string(doc, '$.category') AS raw_category,
       json_extract_string(doc, '$.sub_category') AS raw_sub_category,
       json_extract_string(doc, '$.brand') AS raw_brand,
       json_extract_string(doc, '$.is_available') AS raw_is_available,
       CASE WHEN json_type(doc, '$.tags') = 'NULL' THEN NULL
            ELSE CAST(json_extract(doc, '$.tags') AS VARCHAR) END AS raw_tags,
       json_extract_string(doc, '$.specs.weight_kg') AS raw_weight_kg,
       json_extract_string(doc, '$.specs.warranty_yr') AS raw_warranty_yr,
       json_extract_string(doc, '$.pricing.cost_price') AS raw_cost_price,
       json_extract_string(doc, '$.pricing.list_price') AS raw_list_price,
       json_extract_string(doc, '$.stock.qty_on_hand') AS raw_qty_on_hand,
       json_extract_string(doc, '$.stock.reorder_lvl') AS raw_reorder_lvl,
       json_extract_string(doc, '$.stock.warehouse') AS raw_warehouse,
       _loaded_at
FROM p
