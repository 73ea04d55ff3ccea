WITH entries AS (
    SELECT shop_sku, generate_subscripts(components, 1) AS place, unnest(components, recursive := true)
    FROM shop_listings
),
stored AS (
    SELECT *, count(DISTINCT component_id) OVER (PARTITION BY name) AS n
    FROM entries
    WHERE component_id IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY component_id, shop_sku, place) = 1
),
loaded AS (
    SELECT component_name AS name, command_id, component_type, nullif(nullif(specs, ''), '{}') AS specs,
        greatest((SELECT max(component_id) FROM entries), 0) + row_number() OVER (ORDER BY command_id) AS new_id,
        count(*) OVER (PARTITION BY component_name) AS n
    FROM catalogue_commands
    WHERE command = 'component' AND length(component_name) <= 255 AND length(component_type) <= 50
    QUALIFY row_number() OVER (PARTITION BY component_name ORDER BY command_id) = 1
)
SELECT name, s.n AS stored_count, coalesce(l.n, 0) AS loaded_count, component_id AS stored_id,
    CAST(NULL AS BIGINT) AS command_id, CAST(NULL AS BIGINT) AS new_id, s.component_type, s.specs
FROM stored s LEFT JOIN loaded l USING (name)
UNION ALL
SELECT name, 0, n, NULL, command_id, new_id, component_type, specs FROM loaded ANTI JOIN stored USING (name)
