SELECT category, CAST(round(sum(net_sales), 2) AS DECIMAL(38,2)) AS total_sales
FROM order_fact WHERE category = 'Electronics' GROUP BY category
