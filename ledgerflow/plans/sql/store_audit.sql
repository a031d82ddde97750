WITH verdicts (rule, broken) AS (
    SELECT 'transaction_account',
        NOT EXISTS (FROM accounts a WHERE a.id = account_id AND a.owner_id = t.owner_id)
    FROM bank_transactions t
    UNION ALL SELECT 'transaction_tag', user_tag_category_id IS NOT NULL
        AND user_tag_category_id NOT IN (SELECT id FROM lookups WHERE kind = 'category')
    FROM bank_transactions
    UNION ALL SELECT 'transaction_length',
        length(payee) > 256 OR length(memo) > 256 OR length(clean_payee) > 128
    FROM bank_transactions
    UNION ALL SELECT 'transaction_future', date > DATE '2025-06-20' FROM bank_transactions
    UNION ALL SELECT 'balance_account',
        NOT EXISTS (FROM accounts a WHERE a.id = account_id AND a.owner_id = b.owner_id)
    FROM balances b
    UNION ALL SELECT 'account_lookup',
        account_type_id NOT IN (SELECT id FROM lookups WHERE kind = 'account_type')
        OR currency_id NOT IN (SELECT id FROM lookups WHERE kind = 'currency')
        OR (bank_id IS NOT NULL AND bank_id NOT IN (SELECT id FROM lookups WHERE kind = 'bank'))
    FROM accounts
    UNION ALL SELECT 'operation_security', isin NOT IN (SELECT isin FROM securities)
    FROM security_operations
    UNION ALL SELECT 'operation_type', operation_type NOT IN ('purchase', 'sale', 'tax')
    FROM security_operations
    UNION ALL SELECT 'operation_repeated',
        count(*) OVER (PARTITION BY account_id, date, isin, quantity) > 1
    FROM security_operations
    UNION ALL SELECT 'price_missing', close_price IS NULL FROM security_prices
    UNION ALL SELECT 'plan_dates', end_date < start_date FROM planned_transactions
    UNION ALL SELECT 'plan_frequency', lower(strip_accents(frequency)) NOT IN ('monthly', 'yearly')
    FROM planned_transactions
    UNION ALL SELECT 'loan_rate', flat_rate_value IS NULL FROM loans
)
SELECT rule, count(verdicts.rule) AS checked, count(*) FILTER (broken) AS violations
FROM unnest([
    'transaction_account', 'transaction_tag', 'transaction_length', 'transaction_future',
    'balance_account', 'account_lookup', 'operation_security', 'operation_type',
    'operation_repeated', 'price_missing', 'plan_dates', 'plan_frequency', 'loan_rate'
]) AS rules (rule)
LEFT JOIN verdicts USING (rule)
GROUP BY rule
