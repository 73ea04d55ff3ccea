WITH answers AS (
    SELECT *, TRY_CAST(response_body AS JSON) AS answer,
        answer ->> '$.return.shipment.packages[0].barcode' AS barcode,
        regexp_replace(answer ->> '$.return.shipment.packages[0].label', '^\s+|\s+$', '', 'g') AS label,
        coalesce(is_success AND coalesce(answer ->> '$.return.error', '') = '' AND barcode <> '', false) AS granted,
        coalesce(granted AND label <> ''
            AND regexp_full_match(label, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'), false) AS usable
    FROM api_calls
    WHERE endpoint = 'ProcessShipment'
),
firsts AS (
    SELECT * FROM answers QUALIFY row_number() OVER (PARTITION BY related_id ORDER BY call_id) = 1
)
SELECT order_number, order_line_no,
    CASE WHEN usable THEN 'Shipped' WHEN NOT usable AND bool_or(usable) OVER () THEN 'Failed' ELSE status END AS status,
    if(usable, barcode, tracking_number) AS tracking_number,
    CASE WHEN usable THEN order_number || '.pdf' END AS label_file
FROM order_export
LEFT JOIN firsts ON related_id = CASE WHEN status = 'Awaiting shipment' THEN order_number END
