WITH variants AS (
    SELECT product_no, unnest(variants) AS variant, generate_subscripts(variants, 1) AS variant_no
    FROM catalogue_products
),
accepted AS (
    SELECT * FROM catalogue_commands
    WHERE command = 'offer' AND price IS NOT NULL AND stock IS NOT NULL AND sku IN (SELECT variant.sku FROM variants)
)
SELECT sku, price, stock, command_id, count(*) OVER (PARTITION BY sku) AS updates
FROM accepted
QUALIFY command_id = max(command_id) OVER (PARTITION BY sku)
