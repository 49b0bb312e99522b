-- Per product and UTC order day: the day's revenue and revenue over the trailing seven days.
WITH d AS (
  SELECT o.product_id, CAST(timezone('UTC', o.created_at) AS DATE) AS order_day,
         SUM(o.quantity * p.price) AS day_revenue
  FROM shop_orders o JOIN products p ON o.product_id = p.id
  GROUP BY 1, 2
)
SELECT product_id, order_day, CAST(day_revenue AS DECIMAL(31, 2)) AS day_revenue,
       CAST(SUM(day_revenue) OVER (PARTITION BY product_id ORDER BY order_day
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(31, 2)) AS revenue_7d
FROM d
