-- uses: statement_violations statement_file_scan
SELECT * FROM statement_violations SEMI JOIN statement_file_scan USING (file_id)
