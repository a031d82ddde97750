-- uses: ofx_transaction_scan validate_ofx_files
WITH scanned AS (FROM ofx_transaction_scan ANTI JOIN validate_ofx_files USING (file_id)),
kept AS (
    SELECT id AS transaction_id, 'store' AS kept_from, account_id, date,
        CASE WHEN is_expense THEN -amount ELSE amount END AS amount, payee, memo
    FROM bank_transactions
    UNION ALL
    SELECT transaction_id, 'inbox', account_id, date, amount, payee, memo
    FROM scanned WHERE transaction_id NOT IN (SELECT id FROM bank_transactions)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_id, position) = 1
)
SELECT file_id, position, transaction_id, kept_from, concat_ws(',',
        CASE WHEN s.account_id <> k.account_id THEN 'account_id' END,
        CASE WHEN s.date <> k.date THEN 'date' END,
        CASE WHEN s.amount <> k.amount THEN 'amount' END,
        CASE WHEN s.payee IS DISTINCT FROM k.payee THEN 'payee' END,
        CASE WHEN s.memo IS DISTINCT FROM k.memo THEN 'memo' END) AS differing,
    (s.amount - k.amount)::DECIMAL(24, 2) AS amount_difference
FROM scanned s JOIN kept k USING (transaction_id)
WHERE differing <> ''
