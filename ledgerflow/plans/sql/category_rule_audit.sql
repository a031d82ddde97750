WITH rules AS (SELECT *, lower(strip_accents(payee)) AS folded FROM category_rules),
usage AS (
    SELECT r.id, count(t.id) AS matches, max(date) AS last_match_date
    FROM rules r LEFT JOIN bank_transactions t ON t.owner_id = r.owner_id
        AND t.is_expense = r.is_expense AND lower(strip_accents(clean_payee)) = folded
    GROUP BY r.id
)
SELECT r.id AS rule_id, r.owner_id, matches, last_match_date,
    CASE WHEN bool_or(sibling.category_id <> r.category_id) THEN 'conflict'
        WHEN bool_or(sibling.id < r.id) THEN 'repeat'
        WHEN matches = 0 THEN 'unused' ELSE 'ok' END AS status
FROM rules r JOIN usage USING (id) JOIN rules sibling USING (owner_id, is_expense, folded)
GROUP BY r.id, r.owner_id, matches, last_match_date
