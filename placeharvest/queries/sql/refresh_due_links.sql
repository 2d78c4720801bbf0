WITH due AS (
  SELECT link, max(logged_at) AS last_ok_at,
         row_number() OVER (ORDER BY max(logged_at), link) - 1 AS n_ahead
  FROM run_ledger
  WHERE status = 'ok'
  GROUP BY link
  HAVING max(logged_at) + INTERVAL 336 HOUR < (SELECT max(logged_at) FROM run_ledger)
)
SELECT link, timezone('UTC', last_ok_at) AS last_ok_at,
       n_ahead // 1000 + 1 AS file_no, n_ahead % 1000 + 1 AS row_no
FROM due
