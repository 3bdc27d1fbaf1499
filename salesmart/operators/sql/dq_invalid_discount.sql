WITH {typed_lines}
SELECT count(*) FILTER (WHERE discount < 0 OR discount > 1) AS invalid_discount FROM typed
