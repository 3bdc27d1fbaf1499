SELECT store_id, CAST(round(sum(net_sales), 2) AS DECIMAL(38,2)) AS total_net_sales
FROM order_fact GROUP BY store_id ORDER BY total_net_sales DESC, store_id
