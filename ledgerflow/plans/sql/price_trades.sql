-- uses: arrived_trades statement_file_scan
SELECT * EXCLUDE (name) FROM arrived_trades SEMI JOIN statement_file_scan USING (file_id)
