-- Quantity and money spent per exact order timestamp and product, sorted by time then product.
SELECT o.created_at AS order_date, p.id AS product_id, p.name AS product_name,
       CAST(SUM(o.quantity) AS BIGINT) AS total_order_quantity,
       CAST(ROUND(SUM(o.quantity * p.price), 2) AS DECIMAL(32, 2)) AS total_order_spent
FROM shop_orders o JOIN products p ON o.product_id = p.id
GROUP BY o.created_at, p.id, p.name
ORDER BY order_date, product_id
