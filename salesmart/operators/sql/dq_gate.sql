WITH {typed_lines}
SELECT e.* FROM enriched e JOIN batch_status s USING (batch_id) WHERE s.status = 'PASS'
