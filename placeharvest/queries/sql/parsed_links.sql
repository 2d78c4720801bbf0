-- uses: valid_links, white_space
WITH split AS (
  SELECT *, regexp_extract(
    trim(link, (SELECT characters FROM white_space)),
    '(?s)^([hH][tT][tT][pP][sS]?)://([A-Za-z0-9.-]+)(:[0-9]+|)(/[^?#]*|)(\?[^#]*|)(?:#.*)?$',
    ['scheme', 'host', 'port', 'path', 'query']
  ) AS url
  FROM valid_links
)
SELECT source_file, row_no, link, nullif(lower(url.host), '') AS host,
       lower(url.scheme) || '://' || nullif(lower(url.host), '')
         || if(lower(url.scheme) || url.port IN ('http:80', 'https:443'), '', url.port)
         || if(url.path = '', '/', url.path) || url.query AS canonical
FROM split
