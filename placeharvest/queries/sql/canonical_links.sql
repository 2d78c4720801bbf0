-- uses: parsed_links
SELECT source_file, row_no, host, canonical,
       canonical IS NOT NULL
         AND row_number() OVER (PARTITION BY canonical ORDER BY source_file, row_no) = 1 AS is_first
FROM parsed_links
