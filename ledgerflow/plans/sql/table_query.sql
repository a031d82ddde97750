SELECT bank_id, account_type_id, currency_id, b.name AS bank_name, t.name AS account_type,
    c.abbreviation AS currency, count(*) AS accounts, count(DISTINCT a.owner_id) AS households,
    coalesce(sum((SELECT value FROM balances s WHERE s.account_id = a.id
                  ORDER BY date DESC, s.id DESC LIMIT 1)), 0)::DECIMAL(24, 2) AS deposits
FROM accounts a
LEFT JOIN lookups b ON b.kind = 'bank' AND b.id = bank_id
LEFT JOIN lookups t ON t.kind = 'account_type' AND t.id = account_type_id
LEFT JOIN lookups c ON c.kind = 'currency' AND c.id = currency_id
GROUP BY ALL
