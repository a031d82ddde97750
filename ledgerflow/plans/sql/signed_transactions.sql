SELECT owner_id, account_id, date, CASE WHEN is_expense THEN -amount ELSE amount END AS flow
FROM bank_transactions
