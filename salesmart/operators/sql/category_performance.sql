SELECT category, CAST(count(*) AS BIGINT) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(round(sum(net_sales), 2) AS DECIMAL(38,2)) AS net_sales
FROM order_fact GROUP BY category ORDER BY net_sales DESC, category
