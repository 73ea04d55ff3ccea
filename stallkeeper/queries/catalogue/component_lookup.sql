WITH names AS (
    SELECT component_name, count(*) AS requests
    FROM catalogue_commands
    WHERE command = 'component' AND component_name IS NOT NULL
    GROUP BY component_name
),
known AS (
    SELECT * FROM (SELECT unnest(components, recursive := true) FROM shop_listings) WHERE component_id IS NOT NULL
)
SELECT component_name, requests, count(DISTINCT component_id) AS candidates, min(component_id) AS component_id,
    first(component_type ORDER BY component_id, component_type NULLS LAST) AS component_type
FROM names LEFT JOIN known ON name = component_name
GROUP BY component_name, requests
