-- uses: export_violations statement_file_scan
SELECT * FROM export_violations SEMI JOIN statement_file_scan USING (file_id)
