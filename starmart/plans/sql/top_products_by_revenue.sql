-- The ten products with the highest all-time revenue, ties by product id.
WITH t AS (
  SELECT p.id AS product_id, p.name AS product_name,
         CAST(SUM(o.quantity * p.price) AS DECIMAL(31, 2)) AS revenue,
         CAST(SUM(o.quantity) AS BIGINT) AS quantity
  FROM shop_orders o JOIN products p ON o.product_id = p.id
  GROUP BY p.id, p.name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, revenue, quantity
FROM t
QUALIFY rank <= 10
