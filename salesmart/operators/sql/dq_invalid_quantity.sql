WITH {typed_lines}
SELECT count(*) FILTER (WHERE quantity <= 0) AS invalid_quantity FROM typed
