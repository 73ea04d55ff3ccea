WITH threads AS (
    SELECT thread_id,
        first(concat_ws(' ', firstname, lastname) ORDER BY message_id) AS customer_name,
        first(order_id ORDER BY message_id) AS order_id,
        first(subject ORDER BY message_id) AS subject,
        last(sent_at ORDER BY message_id) AS last_message_at,
        last(body ORDER BY sent_at NULLS LAST, message_id) AS newest_body
    FROM support_messages
    GROUP BY thread_id
)
SELECT * EXCLUDE (newest_body), left(newest_body, 100) AS snippet,
    row_number() OVER (ORDER BY last_message_at DESC NULLS FIRST, thread_id) AS position
FROM threads
