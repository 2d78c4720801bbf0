-- uses: current_entries
WITH totals AS (
  SELECT source_file, row_no, min(run_id) AS first_run_id, count(*) AS n_runs,
         sum(attempts)::BIGINT AS total_attempts
  FROM (SELECT DISTINCT source_file, row_no, run_id, attempts FROM run_ledger)
  GROUP BY source_file, row_no
)
SELECT source_file, row_no, link, run_id, status, http_status,
       timezone('UTC', logged_at) AS logged_at,
       poi.name, poi.address.city, poi.address.district, poi.address.street,
       poi.phone_number, poi.type, first_run_id, n_runs, total_attempts
FROM current_entries
JOIN totals USING (source_file, row_no)
