SELECT thread_id, message_id, sender_type, sent_at, body
FROM support_messages
QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY sent_at DESC NULLS FIRST, message_id DESC) = 1
