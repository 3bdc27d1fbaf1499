SELECT payment_method, CAST(count(*) AS BIGINT) AS order_count,
  CAST(round(sum(net_sales), 2) AS DECIMAL(38,2)) AS net_sales
FROM order_fact GROUP BY payment_method ORDER BY payment_method
