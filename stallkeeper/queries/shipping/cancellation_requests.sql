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
)
SELECT id_type, identifier, shipment_id,
    CASE
        WHEN shipment_id IS NULL THEN 'unmatched'
        WHEN status IN ('cancelled', 'refund_requested') THEN 'skipped'
        WHEN coalesce(label_url, '') = '' THEN 'no_label_url'
        ELSE 'request'
    END AS disposition,
    CASE WHEN disposition = 'request' THEN split_part(label_url, '/label', 1) END AS void_url,
    void_url || '/refund' AS refund_url
FROM resolved
