-- Revenue by product and day, per-product subtotals and a grand total.
SELECT CASE GROUPING(o.product_id, CAST(timezone('UTC', o.created_at) AS DATE))
         WHEN 0 THEN 'detail' WHEN 1 THEN 'product' ELSE 'total' END AS level,
       o.product_id, CAST(timezone('UTC', o.created_at) AS DATE) AS order_day,
       CAST(SUM(o.quantity) AS BIGINT) AS quantity,
       CAST(SUM(o.quantity * p.price) AS DECIMAL(31, 2)) AS revenue
FROM shop_orders o JOIN products p ON o.product_id = p.id
GROUP BY ROLLUP (o.product_id, CAST(timezone('UTC', o.created_at) AS DATE))
