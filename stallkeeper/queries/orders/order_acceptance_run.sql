WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
),
accepts AS (
    SELECT related_id AS order_id, min(call_id) AS call_id, arg_min(is_success, call_id) AS granted
    FROM api_calls
    WHERE endpoint = 'AcceptOrder'
    GROUP BY related_id
),
polls AS (
    SELECT order_id,
        list(CASE WHEN is_success THEN TRY_CAST(response_body AS JSON) ->> 'order_state' END ORDER BY c.call_id)[1:3]
            AS states
    FROM accepts JOIN api_calls c ON related_id = order_id AND c.call_id > accepts.call_id
    WHERE granted AND endpoint = 'GetOrderStatus'
    GROUP BY order_id
),
acceptance AS (
    SELECT order_id,
        coalesce(least(
            list_position(states, 'WAITING_DEBIT_PAYMENT'), list_position(states, 'SHIPPING'),
            list_position(states, 'CANCELLED'), len(states)
        ), 0) AS polls_used,
        states[polls_used] AS last_state,
        CASE
            WHEN last_state IN ('WAITING_DEBIT_PAYMENT', 'SHIPPING') THEN 'accepted'
            WHEN last_state = 'CANCELLED' THEN 'cancelled'
            WHEN NOT granted OR polls_used = 3 THEN 'acceptance_failed'
            ELSE 'pending'
        END AS outcome
    FROM shop_orders JOIN current USING (order_id) LEFT JOIN accepts USING (order_id) LEFT JOIN polls USING (order_id)
    WHERE status = 'pending_acceptance'
)
SELECT order_id, outcome, polls_used, last_state FROM acceptance
