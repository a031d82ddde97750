-- Every statement and export in the folders that are read; `latest` marks those not superseded.
-- Archived files are parsed along with the others, but are never loaded or the latest.
SELECT file_id, owner_id, file_name, lower(right(file_name, 3)) AS kind,
    folder = 'error' AS retried, strlen(content) AS size_bytes, sha256(content) AS digest, content,
    folder = 'archives' AS archived,
    NOT archived AND file_id = max(file_id) OVER (PARTITION BY owner_id, file_name, archived)
        AS latest
FROM inbox_files
WHERE folder IN ('to_process', 'error', 'archives')
    AND lower(right(file_name, 4)) IN ('.ofx', '.csv')
