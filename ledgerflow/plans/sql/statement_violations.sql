-- uses: arrived_files arrived_statements arrived_transactions
WITH unreadable AS (
    SELECT file_id, 'unreadable' AS rule, owner_id FROM arrived_files
    WHERE kind = 'ofx' AND (content IS NULL OR NOT contains(content, '</OFX>')
        OR file_id NOT IN (SELECT file_id FROM arrived_statements))
),
broken AS (
    SELECT file_id, 'bad_statement' AS rule, owner_id FROM arrived_statements
    WHERE bank_id IS NULL OR account_id IS NULL OR account_type IS NULL OR currency IS NULL
        OR balance IS NULL OR date IS NULL OR length(account_type) > 45 OR length(currency) > 4
    UNION ALL SELECT file_id, 'bad_id', owner_id FROM arrived_transactions
    WHERE transaction_id IS NULL
    UNION ALL SELECT file_id, 'bad_date', owner_id FROM arrived_transactions WHERE date IS NULL
    UNION ALL SELECT file_id, 'bad_amount', owner_id FROM arrived_transactions WHERE amount IS NULL
    UNION ALL SELECT file_id, 'too_long', owner_id FROM arrived_transactions
    WHERE length(payee) > 256 OR length(memo) > 256
)
SELECT *, count(*) AS violations
FROM (FROM unreadable UNION ALL FROM broken ANTI JOIN unreadable USING (file_id))
GROUP BY ALL
