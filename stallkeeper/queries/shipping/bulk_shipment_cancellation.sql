WITH files AS (
    SELECT *, ',' AS sep, regexp_extract_all(ltrim(body, chr(65279)), '("[^"]*"|[^"\r\n])+') AS texts
    FROM landed_files
    WHERE kind IN ('cancel_by_shipment_id', 'cancel_by_order_id', 'cancel_by_tracking_pin')
),
split AS (
    SELECT file_id, kind, number - 1 AS record_no, [
        nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(sep || text, sep || '((?:"[^"]*"|[^"' || sep || '])*)', 1)
    ] AS cells
    FROM (SELECT file_id, kind, sep, unnest(texts) AS text, generate_subscripts(texts, 1) AS number FROM files)
),
records AS (
    SELECT *, first(cells) OVER (PARTITION BY file_id ORDER BY record_no) AS header FROM split QUALIFY record_no > 0
),
listed AS (
    SELECT DISTINCT replace(kind, 'cancel_by_', '') AS id_type, cells[list_position(header, 'identifier')] AS identifier
    FROM records
    WHERE identifier IS NOT NULL
),
resolved AS (
    SELECT listed.*, shipments.*
    FROM listed
    LEFT JOIN (
        SELECT shipment_id, unnest(['shipment_id', 'order_id', 'tracking_pin']) AS id_type,
            unnest([shipment_id::TEXT, order_id, tracking_pin]) AS identifier
        FROM shipments
    ) USING (id_type, identifier)
    LEFT JOIN shipments USING (shipment_id)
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
latest AS (
    SELECT * FROM postal QUALIFY row_number() OVER (PARTITION BY related_id, endpoint ORDER BY call_id DESC) = 1
)
SELECT shipment_id, order_id,
    CASE
        WHEN status IN ('cancelled', 'refund_requested') THEN 'skipped'
        WHEN coalesce(s.label_url, '') = '' THEN 'error'
        WHEN void.call_id IS NULL THEN 'pending'
        WHEN void.status_code = 204 THEN 'cancelled'
        WHEN void.network_error OR void.error_code IS DISTINCT FROM '8064' THEN 'cancellation_failed'
        WHEN refund.call_id IS NULL THEN 'pending'
        WHEN refund.network_error THEN 'cancellation_failed'
        WHEN refund.status_code IS DISTINCT FROM 200 THEN 'error'
        WHEN refund.ticket IS NOT NULL THEN 'refund_requested'
        ELSE 'cancellation_failed'
    END AS outcome,
    if(outcome IN ('skipped', 'error', 'pending'), status, outcome) AS new_status,
    CASE WHEN outcome = 'refund_requested' THEN refund.ticket END AS ticket
FROM shipments s
LEFT JOIN latest void ON void.related_id = order_id AND void.endpoint = 'VoidShipment'
LEFT JOIN latest refund ON refund.related_id = order_id AND refund.endpoint = 'RequestShipmentRefund'
WHERE shipment_id IN (SELECT shipment_id FROM resolved)
