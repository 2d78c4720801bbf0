-- uses: current_entries
SELECT entry.source_file, entry.row_no,
       if(listed.row_no IS NULL, 'row_gone', 'link_changed') AS problem,
       entry.link AS ledger_link, listed.link AS current_link,
       (SELECT min(moved.row_no) FROM link_rows AS moved
        WHERE moved.source_file = entry.source_file AND moved.link = entry.link) AS now_at_row
FROM current_entries AS entry
LEFT JOIN (SELECT DISTINCT * FROM link_rows) AS listed
  ON listed.source_file = entry.source_file AND listed.row_no = entry.row_no
WHERE listed.link IS DISTINCT FROM entry.link
  AND entry.source_file IN (SELECT source_file FROM link_rows)
