WITH {typed_lines}, {appended}
SELECT batch_id, order_date, CAST(count(*) AS BIGINT) AS new_rows, CAST(sum(net_sales) AS DECIMAL(38,2)) AS net_sales_added
FROM appended GROUP BY batch_id, order_date
