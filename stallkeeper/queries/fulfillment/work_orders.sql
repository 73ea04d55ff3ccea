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
barcodes AS (
    SELECT sku, entry.barcode AS barcode, last(entry.component ORDER BY place) AS component
    FROM (SELECT sku, unnest(variant.barcodes) AS entry, generate_subscripts(variant.barcodes, 1) AS place FROM found)
    WHERE entry.barcode IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, sku,
    CASE
        WHEN barcode IS NOT NULL THEN 'required'
        WHEN coalesce(len(doc -> '$.order_lines[*]'), 0) = 0 THEN 'no_lines'
        WHEN product_no IS NULL THEN 'unknown_sku'
        ELSE 'nothing_required'
    END AS state,
    barcode, component
FROM (SELECT *, doc ->> '$.order_lines[0].offer_sku' AS sku FROM docs)
LEFT JOIN found USING (sku)
LEFT JOIN barcodes USING (sku)
