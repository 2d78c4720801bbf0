-- uses: exchanges
WITH RECURSIVE newest AS (
  SELECT * FROM exchanges
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
), moves AS (
  SELECT url, redirect_to FROM newest WHERE redirects
), ending(url, final_url, hops) AS (
  SELECT url, redirect_to, 1 FROM moves WHERE redirect_to NOT IN (SELECT url FROM moves)
  UNION ALL
  SELECT moves.url, final_url, hops + 1 FROM moves JOIN ending ON redirect_to = ending.url
)
SELECT moves.url,
       CASE WHEN hops IS NULL THEN 'loop'
            WHEN hops > 30 THEN 'too_long'
            WHEN newest.url IS NULL THEN 'unknown'
            ELSE 'resolved' END AS outcome,
       final_url, hops, newest.http_status AS final_status
FROM moves
LEFT JOIN ending ON ending.url = moves.url
LEFT JOIN newest ON newest.url = final_url
