SELECT clean_payee, count(*) AS transactions, (sum(count(*)) OVER ())::BIGINT AS total
FROM bank_transactions WHERE NOT user_ignore_transaction AND clean_payee IS NOT NULL
GROUP BY clean_payee
QUALIFY transactions >= 0.005 * total
