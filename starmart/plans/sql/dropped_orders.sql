-- Orders the sales report leaves out, with the reason.
SELECT o.id, o.user_id, o.product_id, o.quantity, o.created_at,
       CASE WHEN o.product_id IS NULL THEN 'null_product' ELSE 'unknown_product' END AS reason
FROM shop_orders o
WHERE o.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.id = o.product_id)
