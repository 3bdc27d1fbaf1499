WITH {typed_lines}
SELECT * FROM typed
