WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
),
docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
queue AS (
    SELECT docs.* FROM docs JOIN current USING (order_id)
    WHERE status = 'accepted' AND order_id NOT IN (SELECT order_id FROM shipments)
)
SELECT 'document' AS source, order_id, concat_ws(' ', address ->> 'firstname', address ->> 'lastname') AS name,
    coalesce(array_to_string([
        concat(TRY_CAST(line ->> 'quantity' AS INT), 'x ', line ->> 'offer_sku')
            FOR line IN json_extract(doc, '$.order_lines[*]')
    ], ', '), '') AS attention,
    concat(address ->> 'street_1') AS street, concat(address ->> 'city') AS city,
    concat(address ->> 'state') AS province,
    concat(address ->> 'zip_code') AS postal_code, concat(address ->> 'phone') AS phone,
    concat(doc ->> '$.customer.email') AS email,
    coalesce(TRY_CAST(doc ->> 'total_price' AS DECIMAL(18, 2)), 0) AS declared_value
FROM (SELECT *, doc -> '$.customer.shipping_address' AS address FROM queue)
UNION ALL
SELECT 'export', concat(order_number), concat_ws(' ', ship_first_name, ship_last_name), concat(details),
    concat(ship_street_1), concat(ship_city), concat(ship_state), concat(ship_zip), concat(ship_phone),
    concat(ship_email),
    coalesce(TRY_CAST(regexp_extract(total_amount, '^[+-]?[0-9]{1,12}(\.[0-9]+)?$') AS DECIMAL(18, 2)), 0)
FROM order_export
WHERE status = 'Awaiting shipment'
