WITH
-- DuckDB has no XML parser. These patterns cover the answers in the tables, not all of XML.
xml AS (
    SELECT *, coalesce(regexp_extract(response_body, '^(<\?xml[^>]*>)?\s*<([\w-]+)', 2) <> ''
        AND regexp_extract(response_body, '^(<\?xml[^>]*>)?\s*<([\w-]+)', 2)
            = regexp_extract(response_body, '</([\w-]+)>\s*$', 1), false) AS well_formed,
        CASE WHEN well_formed THEN replace(response_body, '&amp;', '&') END AS text
    FROM api_calls
),
postal AS (
    SELECT *,
        nullif(trim(regexp_extract(text, '<tracking-pin>([^<]*)', 1)), '') AS tracking_pin,
        nullif(trim(regexp_extract(text, '<link rel="label" href="([^"]*)', 1)), '') AS label_url,
        nullif(trim(regexp_extract(text, '(?s)<destination>.*?<name>([^<]*)', 1)), '') AS destination_name,
        nullif(trim(regexp_extract(text, '(?s)<destination>.*?<postal-zip-code>([^<]*)', 1)), '') AS postal_code,
        nullif(trim(regexp_extract(split_part(text, '</message>', 1), '<code>([^<]*)', 1)), '') AS error_code,
        nullif(trim(regexp_extract(split_part(text, '</message>', 1), '<description>([^<]*)', 1)), '') AS error_text,
        nullif(trim(regexp_extract(text, '<service-ticket-id>([^<]*)', 1)), '') AS ticket
    FROM xml
)
SELECT p.tracking_pin, s.order_id, called_at AS issued_at, p.label_url,
    count(*) OVER (PARTITION BY p.tracking_pin) AS calls, s.tracking_pin IS NOT NULL AS replaced
FROM postal p JOIN shipments s ON s.order_id = related_id
WHERE endpoint = 'CreateShipment' AND is_success AND p.tracking_pin IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shipments used WHERE used.tracking_pin = p.tracking_pin)
QUALIFY row_number() OVER (PARTITION BY p.tracking_pin ORDER BY call_id) = 1
