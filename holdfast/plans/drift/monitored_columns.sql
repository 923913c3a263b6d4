-- The 15 columns that the feature table and the logged requests share, besides the key.
-- uses: request_fields
SELECT field_name AS column_name FROM request_fields WHERE field_name != 'msno' AND NOT suffix(field_name, '_half')
