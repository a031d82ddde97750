-- The rows of load_accounts without the ids of their type and currency, which may be generated.
-- uses: account_mentions added_lookups
WITH spellings AS (
    SELECT kind, lower(strip_accents(code)) AS folded, arg_min(code, id) AS code
    FROM (SELECT kind, CASE WHEN kind = 'currency' THEN abbreviation ELSE name END AS code, id
          FROM lookups UNION ALL SELECT kind, code, 0 FROM added_lookups)
    GROUP BY ALL
)
SELECT account_id AS id, owner_id, 'Undefined' AS name, bank_id,
    t.code AS account_type, c.code AS currency
FROM account_mentions m
JOIN spellings t ON t.kind = 'account_type' AND t.folded = lower(strip_accents(m.account_type))
JOIN spellings c ON c.kind = 'currency' AND c.folded = lower(strip_accents(m.currency))
WHERE account_id NOT IN (SELECT id FROM accounts)
QUALIFY turn = min(turn) OVER (PARTITION BY account_id)
