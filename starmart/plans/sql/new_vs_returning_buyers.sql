-- Per UTC month: buyers, first-time buyers and returning buyers.
WITH m AS (
  SELECT DISTINCT user_id, year(timezone('UTC', created_at)) * 12 + month(timezone('UTC', created_at)) - 1 AS m
  FROM shop_orders WHERE user_id IS NOT NULL
), f AS (SELECT user_id, MIN(m) AS first_m FROM m GROUP BY user_id)
SELECT CAST(m.m // 12 AS INTEGER) AS year, CAST(m.m % 12 + 1 AS INTEGER) AS month,
       COUNT(*) AS buyers, COUNT(*) FILTER (WHERE m.m = f.first_m) AS new_buyers,
       COUNT(*) - COUNT(*) FILTER (WHERE m.m = f.first_m) AS returning_buyers
FROM m JOIN f USING (user_id)
GROUP BY m.m
