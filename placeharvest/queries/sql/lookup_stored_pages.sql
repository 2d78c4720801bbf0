-- uses: valid_links
WITH stored AS (
  SELECT url, max({fetched_at: fetched_at, response_id: response_id, body: body}) AS page
  FROM http_responses
  WHERE http_status = 200
  GROUP BY url
)
SELECT source_file, row_no, link, if(url IS NULL, 404, 200) AS http_status, page.response_id,
       timezone('UTC', page.fetched_at) AS fetched_at,
       if(url IS NULL, NULL, coalesce(octet_length(page.body), 0)) AS n_bytes
FROM valid_links
LEFT JOIN stored ON url = link
