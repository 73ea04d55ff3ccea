WITH adds AS (
    SELECT * FROM catalogue_commands WHERE command = 'add' AND product_id IS NOT NULL AND sku IS NOT NULL
),
products AS (
    SELECT *, row_number() OVER (ORDER BY created_by NULLS FIRST, product_no) AS position
    FROM (
        SELECT product_no, product_id, variants, NULL AS created_by FROM catalogue_products
        UNION ALL
        SELECT NULL, product_id, NULL, min(command_id)
        FROM adds ANTI JOIN catalogue_products USING (product_id)
        WHERE adds.brand <> '' AND adds.model <> ''
        GROUP BY product_id
    )
),
stored AS (
    SELECT position, variant_no, product_id, variant.sku AS sku, variant.attributes AS old, NULL AS added_by
    FROM (SELECT *, unnest(variants) AS variant, generate_subscripts(variants, 1) AS variant_no FROM products)
),
accepted AS (
    SELECT position, coalesce(len(variants), 0) AS earlier, adds.*
    FROM adds JOIN (FROM products QUALIFY position = min(position) OVER (PARTITION BY product_id)) p USING (product_id)
    WHERE coalesce(command_id >= created_by, true)
        AND NOT EXISTS (FROM stored WHERE stored.position = p.position AND stored.sku = adds.sku)
    QUALIFY command_id = min(command_id) OVER (PARTITION BY position, sku)
),
variants AS (
    FROM stored
    UNION ALL
    SELECT position, earlier + row_number() OVER (PARTITION BY position ORDER BY command_id), product_id, sku,
        struct_pack(ram, storage, color, processor), command_id
    FROM accepted
),
-- Each update and offer with every variant that was there before it, of which the first counts.
hits AS (
    SELECT position, variant_no, c.*
    FROM catalogue_commands c JOIN variants v ON v.sku = c.sku AND coalesce(added_by < command_id, true)
    WHERE command = 'update' OR (command = 'offer' AND price IS NOT NULL AND stock IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY command_id ORDER BY position, variant_no) = 1
),
patches AS (
    SELECT position, variant_no, arg_max(ram, command_id) AS ram, arg_max(storage, command_id) AS storage,
        arg_max(color, command_id) AS color, arg_max(processor, command_id) AS processor, count(*) AS updates
    FROM hits WHERE command = 'update' GROUP BY ALL
),
offers AS (
    SELECT sku, arg_max(price, command_id) AS price, arg_max(stock, command_id) AS stock
    FROM hits WHERE command = 'offer' GROUP BY sku
)
SELECT position, variant_no, product_id, sku,
    CASE WHEN old.ram IS NOT NULL THEN coalesce(ram, old.ram) END AS ram,
    CASE WHEN old.storage IS NOT NULL THEN coalesce(storage, old.storage) END AS storage,
    CASE WHEN old.color IS NOT NULL THEN coalesce(color, old.color) END AS color,
    CASE WHEN old.processor IS NOT NULL THEN coalesce(processor, old.processor) END AS processor,
    added_by, coalesce(updates, 0) AS updates, price, stock
FROM variants LEFT JOIN patches USING (position, variant_no) LEFT JOIN offers USING (sku)
