WITH variants AS (
    SELECT product_no, unnest(variants) AS variant, generate_subscripts(variants, 1) AS variant_no
    FROM catalogue_products
)
SELECT product_no, coalesce(variant_no, 0) AS variant_no, product_id, brand, model, variant.sku AS sku,
    variant.upc AS upc, unnest(variant.attributes),
    variant.sku IS NOT NULL AND row_number() OVER (PARTITION BY variant.sku ORDER BY product_no, variant_no) = 1
        AS is_first,
    concat_ws(
        ',',
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN brand IS NULL THEN 'brand' END,
        CASE WHEN model IS NULL THEN 'model' END,
        CASE WHEN p.variants IS NULL THEN 'variants' END,
        CASE WHEN variant_no > 0 AND variant.sku IS NULL THEN 'sku' END,
        CASE WHEN variant_no > 0 AND variant.attributes IS NULL THEN 'attributes' END
    ) AS missing_fields
FROM catalogue_products p LEFT JOIN variants USING (product_no)
