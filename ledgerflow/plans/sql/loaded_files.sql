-- The valid files that each mode loads: a batch run skips superseded files, a stream does not.
-- uses: arrived_files statement_violations export_violations
SELECT file_id, unnest(CASE WHEN latest THEN ['batch', 'stream'] ELSE ['stream'] END) AS mode
FROM arrived_files
ANTI JOIN statement_violations USING (file_id)
ANTI JOIN export_violations USING (file_id)
WHERE NOT archived
