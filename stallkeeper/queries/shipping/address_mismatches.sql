SELECT order_number, order_line_no, concat_ws(
    ', ',
    CASE WHEN concat(ship_first_name) <> concat(bill_first_name) THEN 'First Name' END,
    CASE WHEN concat(ship_last_name) <> concat(bill_last_name) THEN 'Last Name' END,
    CASE WHEN concat(ship_street_1) <> concat(bill_street_1) THEN 'Street 1' END
) AS fields
FROM order_export
WHERE fields <> ''
