WITH docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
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
),
checks AS (
    SELECT postal.*, doc -> '$.customer.shipping_address' AS address,
        coalesce(upper(replace(postal_code, ' ', '')) = upper(replace(address ->> 'zip_code', ' ', '')), false)
            AS postal_ok,
        coalesce(contains(
            upper(replace(destination_name, 'ß', 'SS')),
            upper(replace((address ->> 'firstname') || ' ' || (address ->> 'lastname'), 'ß', 'SS'))
        ), false) AS name_ok,
        coalesce(contains(array_to_string(label_pages, ''), tracking_pin), false) AS pin_ok,
        postal_ok AND name_ok AND pin_ok AS valid
    FROM postal LEFT JOIN docs ON order_id = related_id
    WHERE endpoint = 'CreateShipment'
)
SELECT call_id, related_id AS order_id, postal_ok, name_ok, pin_ok, valid
FROM checks
WHERE is_success AND label_pages IS NOT NULL
