-- The fields of the lines that ingestion accepts.
-- uses: csv_fields, rejected_csv_lines
SELECT * FROM csv_fields ANTI JOIN rejected_csv_lines USING (line_id)
