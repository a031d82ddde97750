-- uses: arrived_transactions loaded_files payee_labels
SELECT transaction_id AS id, owner_id, account_id, date, payee, clean_payee, memo,
    abs(amount) AS amount, amount <= 0 AS is_expense, NULL::BIGINT AS user_tag_category_id,
    false AS user_ignore_transaction, file_id, mode
FROM arrived_transactions
JOIN loaded_files USING (file_id)
LEFT JOIN payee_labels USING (owner_id, payee)
WHERE transaction_id NOT IN (SELECT id FROM bank_transactions)
QUALIFY row_number() OVER (PARTITION BY mode, transaction_id ORDER BY file_id, position) = 1
