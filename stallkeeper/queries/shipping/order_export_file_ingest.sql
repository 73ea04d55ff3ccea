WITH files AS (
    SELECT *, if(kind = 'export_tsv', chr(9), ',') AS sep,
        regexp_extract_all(ltrim(body, chr(65279)), '("[^"]*"|[^"\r\n])+') AS texts
    FROM landed_files
    WHERE kind IN ('export_tsv', 'export_csv')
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
)
SELECT file_id, record_no,
    cells[list_position(header, 'Order number')] AS order_number,
    cells[list_position(header, 'Status')] AS status,
    cells[list_position(header, 'Offer SKU')] AS offer_sku,
    cells[list_position(header, 'Details')] AS details,
    cells[list_position(header, 'Quantity')] AS quantity,
    cells[list_position(header, 'Shipping address zip')] AS ship_zip,
    cells[list_position(header, 'Shipping address phone')] AS ship_phone,
    cells[list_position(header, 'Shipping address additional information')] AS ship_info,
    status IS NOT DISTINCT FROM 'Awaiting shipment' AS awaiting
FROM records
WHERE list_contains(header, 'Order number')
