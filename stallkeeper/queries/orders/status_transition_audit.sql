WITH moves AS (
    SELECT order_id, lag(status) OVER by_time AS from_status, status AS to_status,
        (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER by_time)) // 1000000 AS seconds
    FROM order_status_history
    WINDOW by_time AS (PARTITION BY order_id ORDER BY changed_at NULLS LAST, history_id)
)
SELECT from_status, to_status,
    (from_status = 'pending_acceptance' AND to_status IN ('accepted', 'cancelled', 'acceptance_failed'))
        OR (from_status = 'accepted' AND to_status IN ('label_created', 'shipping_failed'))
        OR (from_status = 'label_created' AND to_status IN ('shipped', 'tracking_failed'))
        OR (from_status IN ('label_created', 'shipped', 'tracking_failed')
            AND to_status IN ('shipment_cancelled', 'refund_requested')) AS foreseen,
    count(*) AS moves, count(DISTINCT order_id) AS orders, sum(seconds)::BIGINT AS total_seconds,
    max(seconds) AS max_seconds
FROM moves
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
