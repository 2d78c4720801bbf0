-- uses: current_entries
SELECT source_file, row_no, link, run_id, http_status, attempts, error
FROM current_entries
WHERE status <> 'ok'
