WITH docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
variants AS (
    SELECT product_no, unnest(variants) AS variant, generate_subscripts(variants, 1) AS variant_no
    FROM catalogue_products
),
found AS (
    SELECT variant.sku AS sku, * FROM variants
    QUALIFY row_number() OVER (PARTITION BY variant.sku ORDER BY product_no, variant_no) = 1
),
events AS (
    SELECT *,
        min(event_id) FILTER (event_type IN ('start', 'open')) OVER (PARTITION BY order_id) AS began FROM scan_events
),
begun AS (
    SELECT order_id, coalesce(list(DISTINCT barcode) FILTER (event_type = 'scan' AND event_id > began), []) AS seen
    FROM events
    WHERE began IS NOT NULL
    GROUP BY order_id
),
compared AS (
    SELECT order_id, list_sort(list_distinct([entry.barcode FOR entry IN coalesce(variant.barcodes, [])])) AS needed,
        seen
    FROM docs JOIN begun USING (order_id) JOIN found ON sku = (doc ->> '$.order_lines[0].offer_sku')
)
SELECT order_id, len(needed) AS required, len(needed) - len(missing) AS scanned, len(missing) = 0 AS ready,
    concat(array_to_string(missing, ',')) AS missing_barcodes
FROM (SELECT *, [code FOR code IN needed IF NOT list_contains(seen, code)] AS missing FROM compared)
