WITH {typed_lines}
SELECT count(*) FILTER (WHERE unit_price < 0) AS invalid_price FROM typed
