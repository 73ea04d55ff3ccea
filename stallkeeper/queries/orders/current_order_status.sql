SELECT order_id, status, notes, changed_at, history_id, count(*) OVER (PARTITION BY order_id) AS events
FROM order_status_history
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
