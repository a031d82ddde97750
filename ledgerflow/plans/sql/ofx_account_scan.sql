-- uses: arrived_statements statement_file_scan
SELECT * FROM arrived_statements SEMI JOIN statement_file_scan USING (file_id)
