WITH entries AS (
  SELECT *, lag(status) OVER (PARTITION BY source_file, row_no ORDER BY run_id) AS status_before
  FROM (SELECT DISTINCT * FROM run_ledger)
)
SELECT run_id, count(DISTINCT source_file) AS n_sources, count(*) AS n_rows,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status <> 'ok') AS n_failed,
       sum(attempts)::BIGINT AS n_attempts,
       count(*) FILTER (status_before IS NULL) AS n_new,
       count(*) FILTER (status = 'ok' AND status_before <> 'ok') AS n_recovered,
       timezone('UTC', min(logged_at)) AS started_at,
       timezone('UTC', max(logged_at)) AS ended_at
FROM entries
GROUP BY run_id
