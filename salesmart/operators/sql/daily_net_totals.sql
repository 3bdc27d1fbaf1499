SELECT order_date, CAST(round(sum(net_sales), 2) AS DECIMAL(38,2)) AS total_net_sales
FROM order_fact GROUP BY order_date ORDER BY order_date
