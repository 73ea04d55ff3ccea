WITH variants AS (
    SELECT product_no, unnest(variants) AS variant, generate_subscripts(variants, 1) AS variant_no
    FROM catalogue_products
),
accepted AS (
    SELECT * FROM catalogue_commands
    WHERE command = 'offer' AND price IS NOT NULL AND stock IS NOT NULL AND sku IN (SELECT variant.sku FROM variants)
),
moments AS (
    SELECT * FROM accepted
    WHERE issued_at IS NOT NULL
    QUALIFY command_id = max(command_id) OVER (PARTITION BY sku, issued_at)
),
changes AS (
    SELECT * FROM moments
    QUALIFY lag((price, stock)) OVER (PARTITION BY sku ORDER BY issued_at) IS DISTINCT FROM (price, stock)
)
SELECT sku, row_number() OVER by_time AS version, price, stock, issued_at AS valid_from,
    lead(issued_at) OVER by_time AS valid_to
FROM changes
WINDOW by_time AS (PARTITION BY sku ORDER BY issued_at)
