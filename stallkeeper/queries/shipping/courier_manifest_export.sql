WITH files AS (
    SELECT *, ',' AS sep, regexp_extract_all(ltrim(body, chr(65279)), '("[^"]*"|[^"\r\n])+') AS texts
    FROM landed_files
    WHERE kind = 'sku_mapping'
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
mapping AS (
    SELECT cells[list_position(header, 'Offer SKU')] AS offer_sku,
        last(cells[list_position(header, 'universal-offer-SKU')] ORDER BY file_id, record_no) AS target
    FROM records
    GROUP BY 1
),
clean AS (
    SELECT order_number, total_amount,
        regexp_replace(concat(COLUMNS('^(ship_.*|quantity|sku)$')), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM (SELECT *, coalesce(target, offer_sku) AS sku FROM order_export LEFT JOIN mapping USING (offer_sku))
)
SELECT order_number AS reference, quantity || 'x ' || sku AS attention,
    concat_ws(' ', nullif(ship_first_name, ''), nullif(ship_last_name, '')) AS delivery_name, ship_street_1 AS line_1,
    ship_street_2 AS line_2, ship_info AS line_3, ship_city AS city, ship_state AS province, ship_zip AS postal_code,
    ship_phone AS phone, ship_email AS email, quantity AS pieces, total_amount AS declared_value,
    '20250702' AS shipping_date
FROM clean
