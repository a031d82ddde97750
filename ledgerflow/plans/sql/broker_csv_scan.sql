-- uses: arrived_lines statement_file_scan
SELECT * FROM arrived_lines SEMI JOIN statement_file_scan USING (file_id)
