SELECT order_date, CAST(count(*) AS BIGINT) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(round(sum(gross_sales), 2) AS DECIMAL(38,2)) AS gross_sales,
  CAST(round(sum(discount_amount), 2) AS DECIMAL(38,2)) AS total_discount,
  CAST(round(sum(net_sales), 2) AS DECIMAL(38,2)) AS net_sales
FROM order_fact GROUP BY order_date ORDER BY order_date
