SELECT *, (sum(paid_amount) OVER (PARTITION BY plan_id ORDER BY date))::DECIMAL(24, 2)
    AS total_paid_amount
FROM (
    SELECT t.id AS transaction_id, p.id AS plan_id, t.owner_id, date, t.amount AS paid_amount
    FROM bank_transactions t JOIN planned_transactions p
        ON p.owner_id = t.owner_id AND p.is_expense = t.is_expense
        AND lower(strip_accents(p.payee)) = lower(strip_accents(clean_payee))
        AND date BETWEEN start_date AND coalesce(end_date + INTERVAL 1 MONTH, DATE '2025-06-20')
    QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY end_date NULLS FIRST, p.id) = 1)
