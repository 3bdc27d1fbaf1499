WITH s AS (
  SELECT category, CAST(round(sum(net_sales), 2) AS DECIMAL(38,2)) AS net_sales FROM order_fact GROUP BY category
), c AS (
  SELECT *, CAST(net_sales * 100 AS HUGEINT) AS n, CAST(sum(net_sales) OVER () * 100 AS HUGEINT) AS d FROM s
)
SELECT category, net_sales,
  CASE WHEN d <> 0 THEN CAST(CAST(sign(n) * sign(d) * ((abs(n) * 20000 + abs(d)) // (2 * abs(d))) AS DECIMAL(36,0))
       * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2)) END AS sales_percentage
FROM c ORDER BY net_sales DESC, category
