-- The kept delivery of each order event (DuckDB dialect).
WITH keyed AS (
    SELECT _loaded_at, data,
           CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' THEN data END AS doc
    FROM raw_orders
)
SELECT trim(json_extract_string(doc, '$.event_id'), ' ') AS event_id, _loaded_at, data
FROM keyed
WHERE true
QUALIFY row_number() OVER (PARTITION BY trim(json_extract_string(doc, '$.event_id'), ' ')
                           ORDER BY _loaded_at DESC, data DESC) = 1
    AND lower(json_extract_string(doc, '$.metadata.is_test_event')) != 'true'
