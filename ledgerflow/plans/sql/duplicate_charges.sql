WITH marked AS (
    SELECT *, coalesce(date - lag(date) OVER (
        PARTITION BY owner_id, account_id, clean_payee, amount ORDER BY date, id) > 1, true)
        AS opens_run
    FROM bank_transactions
    WHERE is_expense AND NOT user_ignore_transaction AND amount > 0 AND clean_payee IS NOT NULL
),
runs AS (
    SELECT *, sum(opens_run::INT) OVER (
        PARTITION BY owner_id, account_id, clean_payee, amount ORDER BY date, id) AS run
    FROM marked
)
SELECT first(id ORDER BY date, id) AS first_id, owner_id, account_id, clean_payee, amount,
    min(date) AS first_date, max(date) AS last_date, count(*) AS charges,
    (sum(amount) - amount)::DECIMAL(24, 2) AS excess_amount
FROM runs GROUP BY owner_id, account_id, clean_payee, amount, run HAVING count(*) > 1
