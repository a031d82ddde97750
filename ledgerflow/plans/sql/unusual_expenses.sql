WITH centred AS (
    SELECT *, median(amount::DECIMAL(14, 4)) OVER same_payee AS median_amount
    FROM bank_transactions
    WHERE is_expense AND NOT user_ignore_transaction AND clean_payee IS NOT NULL
    WINDOW same_payee AS (PARTITION BY owner_id, clean_payee)
    QUALIFY count(*) OVER same_payee >= 8
)
SELECT id AS transaction_id, owner_id, clean_payee, date, amount, median_amount,
    (median(abs(amount - median_amount)) OVER (PARTITION BY owner_id, clean_payee))::DECIMAL(14, 4)
        AS deviation
FROM centred
QUALIFY amount > 1.5 * median_amount AND amount > median_amount + 10 * deviation
