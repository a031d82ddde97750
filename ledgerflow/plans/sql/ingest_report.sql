-- uses: ingest_ledger
SELECT owner_id, kind, count(*) AS files, count(*) FILTER (attempt > 1) AS retried,
    count(*) FILTER (status = 'archived') AS succeeded,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (attempt > 1 AND status = 'archived') AS recovered
FROM ingest_ledger GROUP BY ALL
