-- Every two labels of a household are compared. One edit apart means equal after cutting at most
-- one character from each at the first place where they differ.
WITH RECURSIVE spellings AS (
    SELECT owner_id, clean_payee, count(*) AS transactions
    FROM bank_transactions WHERE clean_payee IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT owner_id, x.clean_payee AS a, y.clean_payee AS b
    FROM spellings x JOIN spellings y USING (owner_id)
    WHERE length(a) >= length(b) AND length(b) >= 8
),
links AS (
    SELECT owner_id, unnest([a, b]) AS one, unnest([b, a]) AS other FROM pairs
    WHERE starts_with(a, b || ' ') OR (length(a) <= length(b) + 1 AND list_bool_or(
        list_transform(range(length(a)), lambda cut: left(a, cut) = left(b, cut)
            AND substr(a, cut + 2) = substr(b, cut + 2 - (length(a) - length(b))))))
),
reach (owner_id, label, member) AS (
    SELECT owner_id, clean_payee, clean_payee FROM spellings
    UNION
    SELECT r.owner_id, label, other
    FROM reach r JOIN links l ON l.owner_id = r.owner_id AND one = member
)
SELECT own.owner_id, own.clean_payee, own.transactions,
    first(member ORDER BY m.transactions DESC, member) AS canonical_payee, count(*) AS group_size
FROM reach r
JOIN spellings own ON own.owner_id = r.owner_id AND own.clean_payee = label
JOIN spellings m ON m.owner_id = r.owner_id AND m.clean_payee = member
GROUP BY ALL
