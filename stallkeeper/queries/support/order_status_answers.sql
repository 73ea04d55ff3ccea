WITH current AS (
    SELECT * FROM order_status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS FIRST, history_id DESC) = 1
),
threads AS (
    SELECT thread_id,
        first(concat_ws(' ', firstname, lastname) ORDER BY message_id) AS customer_name,
        first(order_id ORDER BY message_id) AS order_id,
        first(subject ORDER BY message_id) AS subject,
        last(sent_at ORDER BY message_id) AS last_message_at,
        last(body ORDER BY sent_at NULLS LAST, message_id) AS newest_body
    FROM support_messages
    GROUP BY thread_id
),
asked AS (
    SELECT thread_id, message_id, sender_type, intent FROM support_messages
    WHERE message_type <> 'auto_reply'
    QUALIFY message_id = max(message_id) OVER (PARTITION BY thread_id)
)
SELECT thread_id, message_id, order_id, current.status, tracking_pin,
    CASE
        WHEN current.status IN ('label_created', 'shipped') AND tracking_pin <> '' AND shipments.status IS NULL
            THEN 'send_tracking'
        WHEN current.status IN ('pending_acceptance', 'accepted') THEN 'not_shipped_yet'
        ELSE 'hand_to_person'
    END AS answer,
    CASE answer
        WHEN 'send_tracking' THEN format('You can follow order {} with tracking number {}.', order_id, tracking_pin)
        WHEN 'not_shipped_yet' THEN format('We are preparing order {}; it has not shipped yet.', order_id)
    END AS reply
FROM asked JOIN threads USING (thread_id) LEFT JOIN current USING (order_id) LEFT JOIN shipments USING (order_id)
WHERE sender_type = 'customer' AND intent = 'order_status_inquiry'
