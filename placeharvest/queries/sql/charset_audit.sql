SELECT host,
       translate(regexp_extract(coalesce(content_type, ''), '(?i)charset=([^;]*)', 1),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ''"', 'abcdefghijklmnopqrstuvwxyz') AS charset,
       count(*) AS n_pages,
       count(body) - count(try(decode(body))) AS n_not_utf8,
       n_not_utf8 / n_pages AS not_utf8_rate
FROM (SELECT DISTINCT * FROM http_responses WHERE http_status = 200)
GROUP BY host, charset
