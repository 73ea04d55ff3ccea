WITH RECURSIVE docs AS (
    SELECT *, TRY_CAST(raw_order_data AS JSON) AS doc FROM shop_orders
),
purchases AS (
    SELECT doc ->> '$.customer.customer_id' AS customer_id,
        regexp_replace(doc ->> '$.customer.shipping_address.phone', '[^0-9]', '', 'g') AS phone,
        lower(trim(doc ->> '$.customer.email', ' ')) AS email
    FROM docs
    WHERE customer_id <> ''
),
contacts AS (
    SELECT customer_id, phone AS contact FROM purchases WHERE length(phone) >= 7 AND trim(phone, '0') <> ''
    UNION
    SELECT customer_id, email FROM purchases WHERE contains(email, '@')
),
reach (customer_id, member) AS (
    SELECT DISTINCT customer_id, customer_id FROM purchases
    UNION
    SELECT reach.customer_id, theirs.customer_id
    FROM reach JOIN contacts ours ON ours.customer_id = member JOIN contacts theirs USING (contact)
),
counts AS (
    SELECT customer_id AS member, count(*) AS bought FROM purchases GROUP BY customer_id
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size,
    min(bought) FILTER (member = customer_id) AS orders, sum(bought)::BIGINT AS group_orders
FROM reach JOIN counts USING (member)
GROUP BY customer_id
