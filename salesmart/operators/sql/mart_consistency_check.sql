WITH mart_source AS (SELECT * FROM order_fact), {mart_rows},
per AS (SELECT mart, CAST(sum(order_count) AS BIGINT) AS order_count, CAST(sum(net_sales) AS DECIMAL(38,2)) AS net_sales FROM mart_rows GROUP BY mart),
total AS (SELECT count(*) AS n, CAST(round(sum(net_sales), 2) AS DECIMAL(38,2)) AS net FROM order_fact)
SELECT mart, order_count, net_sales, order_count = total.n AND net_sales = total.net AS consistent FROM per, total
