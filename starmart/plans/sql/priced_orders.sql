-- Orders with a known product, its name and unit price, and the exact line amount.
SELECT o.id, o.user_id, o.product_id, o.quantity, o.created_at,
       p.name AS product_name, p.price,
       CAST(o.quantity * p.price AS DECIMAL(21, 2)) AS line_amount
FROM shop_orders o JOIN products p ON o.product_id = p.id
