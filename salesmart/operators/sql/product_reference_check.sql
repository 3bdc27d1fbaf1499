WITH {typed_lines},
categories AS (
  SELECT product_id, category AS usual_category FROM order_fact GROUP BY product_id, category
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category) = 1
),
prices AS (
  SELECT product_id, unit_price AS usual_price FROM order_fact
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY unit_price) = (count(*) OVER (PARTITION BY product_id) + 1) // 2
),
compared AS (
  SELECT t.batch_id, t.line_no, t.product_id, t.category, c.usual_category, t.unit_price, p.usual_price,
    list_filter([
      CASE WHEN t.category <> c.usual_category THEN 'category' END,
      CASE WHEN 2 * t.unit_price < p.usual_price OR t.unit_price > 2 * p.usual_price THEN 'price' END
    ], lambda x: x IS NOT NULL) AS findings
  FROM typed t JOIN categories c USING (product_id) JOIN prices p USING (product_id)
)
SELECT * FROM compared WHERE len(findings) > 0
