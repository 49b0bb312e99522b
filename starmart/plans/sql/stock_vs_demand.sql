-- Every product's stock against the units ordered, with the shortfall.
WITH d AS (SELECT product_id, SUM(quantity) AS ordered FROM shop_orders GROUP BY product_id)
SELECT p.id AS product_id, p.name AS product_name, p.stock,
       CAST(COALESCE(d.ordered, 0) AS BIGINT) AS ordered,
       CAST(GREATEST(COALESCE(d.ordered, 0) - p.stock, 0) AS BIGINT) AS shortfall
FROM products p LEFT JOIN d ON d.product_id = p.id
