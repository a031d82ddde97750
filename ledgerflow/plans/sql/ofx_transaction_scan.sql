-- uses: arrived_transactions statement_file_scan
SELECT * FROM arrived_transactions SEMI JOIN statement_file_scan USING (file_id)
