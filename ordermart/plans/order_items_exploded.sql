-- One row per item of every order delivery, repeats kept (DuckDB dialect).
WITH p AS (
    SELECT _loaded_at,
           CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc
    FROM raw_orders
),
items AS (
    SELECT _loaded_at, trim(json_extract_string(doc, '$.event_id'), ' ') AS event_id,
           CASE json_type(doc, '$.order.items')
               WHEN 'ARRAY' THEN json_extract(doc, '$.order.items[*]')
               WHEN 'OBJECT' THEN [json_extract(doc, '$.order.items')]
               ELSE [] END AS arr
    FROM p
)
SELECT _loaded_at, event_id, CAST(i - 1 AS INTEGER) AS item_position,
       json_extract_string(arr[i], '$.product_id') AS product_id,
       json_extract_string(arr[i], '$.qty') AS qty,
       json_extract_string(arr[i], '$.unit_price') AS unit_price,
       json_extract_string(arr[i], '$.discount_pct') AS discount_pct
FROM items, range(1, len(arr) + 1) AS t(i)
