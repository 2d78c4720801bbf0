-- uses: white_space
SELECT DISTINCT source_file, row_no, link
FROM link_rows
WHERE trim(link, (SELECT characters FROM white_space)) <> ''
  AND link NOT IN (
    '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
  )
