-- The sales report at UTC day grain.
SELECT CAST(timezone('UTC', o.created_at) AS DATE) AS order_day, p.id AS product_id, p.name AS product_name,
       CAST(SUM(o.quantity) AS BIGINT) AS total_order_quantity,
       CAST(ROUND(SUM(o.quantity * p.price), 2) AS DECIMAL(32, 2)) AS total_order_spent
FROM shop_orders o JOIN products p ON o.product_id = p.id
GROUP BY 1, 2, 3
ORDER BY order_day, product_id
