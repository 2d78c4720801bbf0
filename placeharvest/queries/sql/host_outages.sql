-- uses: exchanges
WITH judged AS (
  SELECT *, coalesce(http_status >= 500, true) AS is_down FROM exchanges WHERE host IS NOT NULL
), grouped AS (
  SELECT *, count(*) FILTER (NOT is_down) OVER (
    PARTITION BY host ORDER BY fetched_at DESC, response_id DESC
  ) AS answers_to_come
  FROM judged
)
SELECT host,
       first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
       timezone('UTC', min(fetched_at)) AS started_at,
       timezone('UTC', max(fetched_at) FILTER (is_down)) AS ended_at,
       count(*) FILTER (is_down) AS n_responses,
       count(DISTINCT url) FILTER (is_down) AS n_urls,
       timezone('UTC', max(fetched_at) FILTER (NOT is_down)) AS recovered_at
FROM grouped
GROUP BY host, answers_to_come
HAVING n_responses > 3
