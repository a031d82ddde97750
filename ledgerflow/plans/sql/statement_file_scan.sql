-- uses: arrived_files
SELECT * EXCLUDE (content, archived, latest) FROM arrived_files WHERE latest
