-- uses: exchanges
WITH judged AS (
  SELECT *, coalesce(http_status >= 500, true) AS is_down,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) AS age
  FROM exchanges
), grouped AS (
  SELECT *, count(*) FILTER (NOT is_down) OVER (
    PARTITION BY host ORDER BY fetched_at, response_id
  ) AS answers_so_far
  FROM judged
  WHERE host IS NOT NULL
)
SELECT url AS link, host, timezone('UTC', fetched_at) AS last_tried_at,
       timezone('UTC', min(fetched_at) OVER stretch) AS outage_started_at,
       timezone('UTC', max(fetched_at) OVER stretch) AS outage_ended_at
FROM grouped
WHERE is_down
WINDOW stretch AS (PARTITION BY host, answers_so_far)
QUALIFY age = 1 AND count(*) OVER stretch > 3
