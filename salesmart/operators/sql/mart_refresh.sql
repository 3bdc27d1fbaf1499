WITH mart_source AS (SELECT * FROM order_fact), {mart_rows}
SELECT * FROM mart_rows
