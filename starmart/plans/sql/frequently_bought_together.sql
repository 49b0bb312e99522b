-- For each product the five others with the greatest share of common buyers.
WITH bought AS (
  SELECT DISTINCT o.user_id, o.product_id FROM shop_orders o JOIN products p ON p.id = o.product_id WHERE o.user_id IS NOT NULL
), buyers AS (
  SELECT product_id, COUNT(*) AS n FROM bought GROUP BY product_id
), shared AS (
  SELECT a.product_id, b.product_id AS other_product_id, COUNT(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY ALL
), ranked AS (
  SELECT s.*, s.shared_buyers / (x.n + y.n - s.shared_buyers) AS overlap,
         ROW_NUMBER() OVER (PARTITION BY s.product_id ORDER BY s.shared_buyers / (x.n + y.n - s.shared_buyers) DESC, s.other_product_id) AS rank
  FROM shared s JOIN buyers x ON x.product_id = s.product_id JOIN buyers y ON y.product_id = s.other_product_id
)
SELECT r.product_id, CAST(r.rank AS INTEGER) AS rank, r.other_product_id, p.name AS other_product_name, r.shared_buyers, r.overlap
FROM ranked r JOIN products p ON p.id = r.other_product_id WHERE r.rank <= 5
