-- uses: flatten_records
SELECT link, source_file, row_no, timezone('UTC', entry.logged_at) AS logged_at,
       name, city, district, street, phone_number, type,
       count(*) OVER (PARTITION BY link) AS n_rows
FROM flatten_records
JOIN (SELECT DISTINCT source_file, row_no, run_id, logged_at FROM run_ledger) AS entry
  USING (source_file, row_no, run_id)
QUALIFY row_number() OVER (
  PARTITION BY link ORDER BY run_id DESC, entry.logged_at DESC, source_file DESC, row_no DESC
) = 1
