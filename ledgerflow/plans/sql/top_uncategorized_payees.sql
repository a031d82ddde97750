SELECT owner_id, (row_number() OVER (
        PARTITION BY owner_id ORDER BY sum(t.amount) DESC, is_expense DESC, clean_payee))::INT
        AS place,
    clean_payee, is_expense, count(*) AS transactions, sum(t.amount)::DECIMAL(24, 2) AS amount,
    max(date) AS last_date
FROM bank_transactions t
ANTI JOIN category_rules r ON r.owner_id = t.owner_id AND r.is_expense = t.is_expense
    AND lower(strip_accents(r.payee)) = lower(strip_accents(clean_payee))
WHERE NOT user_ignore_transaction AND user_tag_category_id IS NULL AND clean_payee IS NOT NULL
GROUP BY owner_id, clean_payee, is_expense
QUALIFY place <= 10
