-- The rows of load_balances without their generated ids.
-- uses: ofx_account_scan validate_ofx_files
SELECT account_id, date, owner_id, balance AS value, file_id
FROM ofx_account_scan
ANTI JOIN validate_ofx_files USING (file_id)
ANTI JOIN balances USING (account_id, date)
QUALIFY row_number() OVER (PARTITION BY account_id, date ORDER BY file_id, position DESC) = 1
