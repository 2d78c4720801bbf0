-- uses: valid_links, pending_links, current_entries
WITH facts AS (
  SELECT DISTINCT source_file, row_no, 'listed' AS kind, NULL::BIGINT AS run_id FROM link_rows
  UNION ALL SELECT source_file, row_no, 'valid', NULL FROM valid_links
  UNION ALL SELECT source_file, row_no, 'pending', NULL FROM pending_links
  UNION ALL SELECT source_file, row_no, if(status = 'ok', 'ok', 'failed'), run_id
  FROM current_entries
)
SELECT source_file,
       count(*) FILTER (kind = 'listed') AS n_listed,
       count(*) FILTER (kind = 'valid') AS n_valid,
       count(*) FILTER (kind = 'pending') AS n_pending,
       count(*) FILTER (kind = 'ok') AS n_ok,
       count(*) FILTER (kind = 'failed') AS n_failed,
       coalesce(max(row_no) FILTER (run_id IS NOT NULL), 0) AS last_row,
       max(run_id) AS last_run_id
FROM facts
GROUP BY source_file
