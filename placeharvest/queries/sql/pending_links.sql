-- uses: valid_links
SELECT source_file, row_no, link
FROM valid_links
ANTI JOIN run_ledger USING (source_file, row_no)
