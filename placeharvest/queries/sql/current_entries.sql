SELECT *
FROM run_ledger
QUALIFY row_number() OVER (PARTITION BY source_file, row_no ORDER BY run_id DESC) = 1
