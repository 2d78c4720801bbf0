-- uses: valid_links
WITH marked AS (
  SELECT source_file, row_no, done.row_no IS NOT NULL AS is_done
  FROM valid_links
  LEFT JOIN (SELECT DISTINCT source_file, row_no FROM run_ledger) AS done
    USING (source_file, row_no)
), counted AS (
  SELECT *,
         sum(is_done::INTEGER) OVER (PARTITION BY source_file ORDER BY row_no) AS done_so_far,
         sum(is_done::INTEGER) OVER (PARTITION BY source_file) AS done_in_all
  FROM marked
)
SELECT source_file, min(row_no) AS first_row, max(row_no) AS last_row, count(*) AS n_rows,
       done_so_far < done_in_all AS is_hole
FROM counted
WHERE NOT is_done
GROUP BY source_file, done_so_far, done_in_all
