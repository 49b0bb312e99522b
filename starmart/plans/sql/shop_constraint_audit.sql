-- Rows of the shop tables breaking each declared rule.
WITH pk_users AS (SELECT id, COUNT(*) AS n FROM shop_users GROUP BY id),
     pk_products AS (SELECT id, COUNT(*) AS n FROM products GROUP BY id),
     pk_orders AS (SELECT id, COUNT(*) AS n FROM shop_orders GROUP BY id),
     emails AS (SELECT email, COUNT(*) AS n FROM shop_users WHERE email IS NOT NULL GROUP BY email)
SELECT 'shop_users' AS table_name, 'primary_key' AS rule, 'id' AS column_name,
       CAST(COALESCE(SUM(n) FILTER (WHERE id IS NULL OR n >= 2), 0) AS BIGINT) AS violations FROM pk_users
UNION ALL SELECT 'products', 'primary_key', 'id', CAST(COALESCE(SUM(n) FILTER (WHERE id IS NULL OR n >= 2), 0) AS BIGINT) FROM pk_products
UNION ALL SELECT 'shop_orders', 'primary_key', 'id', CAST(COALESCE(SUM(n) FILTER (WHERE id IS NULL OR n >= 2), 0) AS BIGINT) FROM pk_orders
UNION ALL SELECT 'shop_users', 'unique', 'email', CAST(COALESCE(SUM(n) FILTER (WHERE n >= 2), 0) AS BIGINT) FROM emails
UNION ALL SELECT 'shop_users', 'not_null', 'name', COUNT(*) FILTER (WHERE name IS NULL) FROM shop_users
UNION ALL SELECT 'shop_users', 'not_null', 'email', COUNT(*) FILTER (WHERE email IS NULL) FROM shop_users
UNION ALL SELECT 'shop_users', 'max_length_100', 'name', COUNT(*) FILTER (WHERE length(name) > 100) FROM shop_users
UNION ALL SELECT 'shop_users', 'max_length_100', 'email', COUNT(*) FILTER (WHERE length(email) > 100) FROM shop_users
UNION ALL SELECT 'products', 'not_null', 'name', COUNT(*) FILTER (WHERE name IS NULL) FROM products
UNION ALL SELECT 'products', 'not_null', 'price', COUNT(*) FILTER (WHERE price IS NULL) FROM products
UNION ALL SELECT 'products', 'not_null', 'stock', COUNT(*) FILTER (WHERE stock IS NULL) FROM products
UNION ALL SELECT 'products', 'max_length_100', 'name', COUNT(*) FILTER (WHERE length(name) > 100) FROM products
UNION ALL SELECT 'shop_orders', 'not_null', 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'foreign_key', 'user_id',
  COUNT(*) FILTER (WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.id = shop_orders.user_id)) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'foreign_key', 'product_id',
  COUNT(*) FILTER (WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.id = shop_orders.product_id)) FROM shop_orders
