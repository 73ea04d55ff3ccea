WITH variants AS (
    SELECT product_no, unnest(variants) AS variant, generate_subscripts(variants, 1) AS variant_no
    FROM catalogue_products
),
found AS (
    SELECT variant.sku AS sku, * FROM variants
    QUALIFY row_number() OVER (PARTITION BY variant.sku ORDER BY product_no, variant_no) = 1
),
hits AS (
    SELECT product_no, variant_no, arg_max(ram, command_id) AS ram, arg_max(storage, command_id) AS storage,
        arg_max(color, command_id) AS color, arg_max(processor, command_id) AS processor, count(*) AS commands
    FROM catalogue_commands JOIN found USING (sku)
    WHERE command = 'update'
    GROUP BY product_no, variant_no
)
SELECT product_no, variant_no, sku,
    CASE WHEN old.ram IS NOT NULL THEN coalesce(ram, old.ram) END AS ram,
    CASE WHEN old.storage IS NOT NULL THEN coalesce(storage, old.storage) END AS storage,
    CASE WHEN old.color IS NOT NULL THEN coalesce(color, old.color) END AS color,
    CASE WHEN old.processor IS NOT NULL THEN coalesce(processor, old.processor) END AS processor,
    coalesce(commands, 0) AS commands
FROM (SELECT *, variant.sku AS sku, variant.attributes AS old FROM variants)
LEFT JOIN hits USING (product_no, variant_no)
