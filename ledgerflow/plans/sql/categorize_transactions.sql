WITH categories AS (
    SELECT id, lower(strip_accents(name)) AS folded,
        CASE WHEN parent_id IN (SELECT id FROM lookups WHERE kind = 'category')
            THEN parent_id END AS parent_id
    FROM lookups WHERE kind = 'category'
),
patterns AS (
    SELECT id, lower(strip_accents(name)) = 'retrait' AS withdrawal,
        lower(strip_accents(unnest(memo_patterns))) AS pattern,
        generate_subscripts(memo_patterns, 1)::INT AS pattern_position,
        (SELECT min(id) FROM categories WHERE folded = 'retrait') AS withdrawal_id,
        (SELECT min(id) FROM categories WHERE folded = 'non categorise') AS default_id
    FROM lookups WHERE kind = 'payment_method'
)
SELECT t.id AS transaction_id, p.id AS payment_method_id, pattern_position, r.id AS rule_id,
    t.owner_id, account_id, date, t.is_expense, amount,
    CASE WHEN withdrawal THEN withdrawal_id
        ELSE coalesce(tagged.id, ruled.id, default_id) END AS category_id,
    CASE WHEN withdrawal THEN withdrawal_id
        ELSE coalesce(tagged.parent_id, ruled.parent_id, ruled.id, default_id)
        END AS parent_category_id,
    CASE WHEN withdrawal THEN 'withdrawal' WHEN tagged.id IS NOT NULL THEN 'tag'
        WHEN ruled.id IS NOT NULL THEN 'rule' ELSE 'default' END AS source
FROM bank_transactions t
JOIN patterns p ON lower(strip_accents(memo)) LIKE pattern ESCAPE '\'
LEFT JOIN category_rules r ON r.owner_id = t.owner_id AND r.is_expense = t.is_expense
    AND lower(strip_accents(r.payee)) = lower(strip_accents(clean_payee))
LEFT JOIN categories tagged ON tagged.id = user_tag_category_id
LEFT JOIN categories ruled ON ruled.id = r.category_id
WHERE NOT user_ignore_transaction
