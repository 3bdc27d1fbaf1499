WITH {typed_lines}
SELECT order_id, batch_id, line_no, order_date, category, quantity, gross_sales, discount_amount, net_sales
FROM enriched WHERE order_id IS NOT NULL ORDER BY order_id, batch_id, line_no LIMIT 20
