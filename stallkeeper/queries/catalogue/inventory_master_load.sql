WITH assessed AS (
    SELECT command_id, command AS kind,
        coalesce(length(component_name) <= 255 AND length(component_type) <= 50, false) AS accepted,
        component_name AS name, component_type AS detail, nullif(nullif(specs, ''), '{}') AS specs,
        (SELECT max(entry.component_id) FROM (SELECT unnest(components) AS entry FROM shop_listings)) AS last_id
    FROM catalogue_commands
    WHERE command = 'component'
    UNION ALL
    SELECT command_id, command, coalesce(length(model) <= 255 AND (brand IS NULL OR length(brand) <= 100), false),
        model,
        brand, NULL, (SELECT max(base_product_id) FROM shop_listings)
    FROM catalogue_commands
    WHERE command = 'base_product'
)
SELECT * EXCLUDE (last_id),
    CASE WHEN accepted
        THEN greatest(last_id, 0) + row_number() OVER (PARTITION BY kind, accepted ORDER BY command_id) END
        AS new_id
FROM assessed
