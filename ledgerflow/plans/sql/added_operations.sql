-- uses: arrived_trades loaded_files added_securities
SELECT t.* EXCLUDE (name), mode
FROM arrived_trades t
JOIN loaded_files f USING (file_id)
ANTI JOIN security_operations USING (account_id, date, isin, quantity)
WHERE isin IN (SELECT isin FROM securities)
    OR isin IN (SELECT isin FROM added_securities s WHERE s.mode = f.mode)
QUALIFY file_id = min(file_id) OVER (PARTITION BY mode, account_id, date, isin, quantity)
