-- uses: payee_labels
SELECT id AS transaction_id, owner_id,
    t.clean_payee AS old_clean_payee, l.clean_payee AS new_clean_payee
FROM bank_transactions t LEFT JOIN payee_labels l USING (owner_id, payee)
WHERE t.clean_payee IS DISTINCT FROM l.clean_payee
