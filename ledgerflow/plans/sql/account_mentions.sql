-- The accounts that valid files mention, numbered with statements before exports.
-- uses: ofx_account_scan broker_csv_scan validate_ofx_files validate_broker_files
SELECT *, row_number() OVER (ORDER BY stage, file_id, position) AS turn
FROM (
    SELECT 0 AS stage, file_id, position, owner_id, account_id, bank_id, account_type, currency
    FROM ofx_account_scan ANTI JOIN validate_ofx_files USING (file_id)
    UNION ALL
    SELECT 1, file_id, line, owner_id, account_id, 0, 'INVESTMENT', 'EUR'
    FROM broker_csv_scan ANTI JOIN validate_broker_files USING (file_id))
