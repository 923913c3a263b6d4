-- uses: request_values
SELECT request_id, field_name, error FROM request_values WHERE error IS NOT NULL
UNION ALL
SELECT request_id, 'body', 'not_an_object' FROM score_requests ANTI JOIN request_values USING (request_id)
