-- uses: parsed_links, pending_links
WITH queued AS (
  SELECT link, host, count(*) AS n_rows, min(listed_at) AS first_listed_at,
         row_number() OVER (PARTITION BY host ORDER BY min(listed_at), link) - 1 AS n_ahead
  FROM pending_links
  JOIN parsed_links USING (source_file, row_no, link)
  JOIN (SELECT DISTINCT source_file, row_no, listed_at FROM link_rows) USING (source_file, row_no)
  WHERE host IS NOT NULL
  GROUP BY link, host
)
SELECT link, host, n_rows, timezone('UTC', first_listed_at) AS first_listed_at,
       n_ahead // 3 + 1 AS wave, (n_ahead % 3 + 1)::INTEGER AS slot
FROM queued
