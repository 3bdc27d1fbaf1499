WITH {typed_lines}
SELECT * FROM enriched
