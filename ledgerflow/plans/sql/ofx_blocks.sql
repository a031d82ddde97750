-- The statement and transaction blocks of all arrived files, each with a map of its fields.
-- uses: arrived_files
WITH statements AS (
    SELECT file_id, unnest(found) AS block, generate_subscripts(found, 1) AS statement
    FROM (
        SELECT file_id, regexp_extract_all(content, '(?s)<STMTRS>(.*?)</STMTRS>', 1) AS found
        FROM arrived_files WHERE kind = 'ofx')
),
blocks AS (
    SELECT file_id, 'file' AS part, 0 AS statement, 0 AS entry, content AS block,
        ['DTSERVER'] AS tags
    FROM arrived_files WHERE kind = 'ofx'
    UNION ALL
    SELECT file_id, 'statement', statement, 0, block, ['BANKID', 'ACCTID', 'ACCTTYPE', 'CURDEF']
    FROM statements
    UNION ALL
    SELECT file_id, 'ledger', statement, 0,
        regexp_extract(block, '(?s)<LEDGERBAL>(.*?)</LEDGERBAL>', 1), ['BALAMT']
    FROM statements
    UNION ALL
    SELECT file_id, 'entry', statement, generate_subscripts(found, 1), unnest(found),
        ['FITID', 'DTPOSTED', 'TRNAMT', 'NAME', 'MEMO']
    FROM (SELECT *, regexp_extract_all(block, '(?s)<STMTTRN>(.*?)</STMTTRN>', 1) AS found
          FROM statements)
),
trimmed AS (
    SELECT file_id, part, statement, entry, tag,
        regexp_replace(regexp_extract(block, '<' || tag || '>([^<]*)', 1),
            '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS raw
    FROM (SELECT *, unnest(tags) AS tag FROM blocks)
)
SELECT file_id, part, statement, entry, map_from_entries(list((tag, {
    'text': nullif(replace(replace(replace(raw, '&lt;', '<'), '&gt;', '>'), '&amp;', '&'), ''),
    'number': CASE WHEN regexp_full_match(raw, '[0-9]+') THEN try_cast(raw AS BIGINT) END,
    'amount': CASE WHEN regexp_full_match(raw, '[+-]?[0-9]+([.,][0-9]+)?')
        THEN try_cast(replace(raw, ',', '.') AS DECIMAL(10, 2)) END,
    'day': CASE WHEN regexp_matches(raw, '^[0-9]{8}') AND raw NOT LIKE '0000%'
        THEN try_cast(raw[1:4] || '-' || raw[5:6] || '-' || raw[7:8] AS DATE) END}))) AS fields
FROM trimmed
GROUP BY ALL
