SELECT category, CAST(round(sum(net_sales), 2) AS DECIMAL(38,2)) AS total_net_sales
FROM order_fact GROUP BY category ORDER BY total_net_sales DESC, category
