-- The four marts in one long table over a CTE named mart_source.
mart_rows AS (
  SELECT 'daily' AS mart, strftime(order_date, '%Y-%m-%d') AS key_value, CAST(count(*) AS BIGINT) AS order_count,
    CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(round(sum(gross_sales), 2) AS DECIMAL(38,2)) AS gross_sales,
    CAST(round(sum(discount_amount), 2) AS DECIMAL(38,2)) AS total_discount,
    CAST(round(sum(net_sales), 2) AS DECIMAL(38,2)) AS net_sales
  FROM mart_source GROUP BY order_date
  UNION ALL
  SELECT 'category', category, CAST(count(*) AS BIGINT), CAST(sum(quantity) AS BIGINT), NULL, NULL,
    CAST(round(sum(net_sales), 2) AS DECIMAL(38,2)) FROM mart_source GROUP BY category
  UNION ALL
  SELECT 'store', store_id, CAST(count(*) AS BIGINT), CAST(sum(quantity) AS BIGINT), NULL, NULL,
    CAST(round(sum(net_sales), 2) AS DECIMAL(38,2)) FROM mart_source GROUP BY store_id
  UNION ALL
  SELECT 'payment', payment_method, CAST(count(*) AS BIGINT), NULL, NULL, NULL,
    CAST(round(sum(net_sales), 2) AS DECIMAL(38,2)) FROM mart_source GROUP BY payment_method
)
