-- uses: exchanges
WITH judged AS (
  SELECT *, coalesce(http_status = 200, false) OR redirects AS is_good FROM exchanges
), followed AS (
  SELECT *, lead(fetched_at) OVER visits <= fetched_at + INTERVAL 60 SECOND AS retried,
         lead(is_good) OVER visits AS next_is_good
  FROM judged
  WINDOW visits AS (PARTITION BY url ORDER BY fetched_at, response_id)
)
SELECT host, http_status, count(*) AS n_failures,
       count(*) FILTER (retried) AS n_retried,
       count(*) FILTER (retried AND next_is_good) AS n_recovered,
       n_recovered / nullif(n_retried, 0) AS recovery_rate
FROM followed
WHERE NOT is_good
GROUP BY host, http_status
