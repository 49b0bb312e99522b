-- Orders, units and revenue per UTC calendar month.
SELECT CAST(year(timezone('UTC', o.created_at)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', o.created_at)) AS INTEGER) AS month,
       COUNT(*) AS orders, CAST(SUM(o.quantity) AS BIGINT) AS quantity,
       CAST(SUM(o.quantity * p.price) AS DECIMAL(31, 2)) AS revenue
FROM shop_orders o JOIN products p ON o.product_id = p.id
GROUP BY 1, 2
