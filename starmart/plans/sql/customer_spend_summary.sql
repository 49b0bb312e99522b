-- Per buyer: orders, units, money spent, first and last order, with the account's name and email.
WITH b AS (
  SELECT o.user_id, COUNT(*) AS orders, CAST(SUM(o.quantity) AS BIGINT) AS quantity,
         CAST(SUM(o.quantity * p.price) AS DECIMAL(31, 2)) AS spent,
         MIN(o.created_at) AS first_order_at, MAX(o.created_at) AS last_order_at
  FROM shop_orders o JOIN products p ON o.product_id = p.id
  WHERE o.user_id IS NOT NULL
  GROUP BY o.user_id
)
SELECT b.user_id, u.name, u.email, b.orders, b.quantity, b.spent, b.first_order_at, b.last_order_at
FROM b LEFT JOIN shop_users u ON u.id = b.user_id
