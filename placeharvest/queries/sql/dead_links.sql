-- uses: exchanges, valid_links
WITH telling AS (
  SELECT *, bool_and(http_status IN (404, 410)) OVER (
    PARTITION BY url ORDER BY fetched_at DESC, response_id DESC
  ) AS gone_ever_since
  FROM exchanges
  WHERE http_status IN (200, 404, 410) OR http_status BETWEEN 300 AND 399
)
SELECT link, last(http_status ORDER BY fetched_at, response_id) AS http_status,
       count(*) FILTER (gone_ever_since) AS n_dead,
       timezone('UTC', min(fetched_at) FILTER (gone_ever_since)) AS dead_since,
       timezone('UTC', max(fetched_at) FILTER (telling.http_status = 200)) AS last_ok_at,
       n_rows
FROM telling
JOIN (SELECT link, count(*) AS n_rows FROM valid_links GROUP BY link) ON link = url
GROUP BY link, n_rows
HAVING n_dead > 0
