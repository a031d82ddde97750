SELECT e.id AS expense_id, i.id AS income_id, owner_id, e.account_id AS from_account_id,
    i.account_id AS to_account_id, e.date, amount, (i.date - e.date)::INT AS lag_days
FROM bank_transactions e JOIN bank_transactions i USING (owner_id, amount)
WHERE e.is_expense AND NOT i.is_expense AND e.account_id <> i.account_id AND amount > 0
    AND i.date - e.date BETWEEN 0 AND 3
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY lag_days, i.id) = 1
    AND row_number() OVER (PARTITION BY i.id ORDER BY lag_days, e.id) = 1
