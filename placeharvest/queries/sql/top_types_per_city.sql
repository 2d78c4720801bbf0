-- uses: latest_record_per_link, white_space
WITH places AS (
  SELECT link, city, type, count(*) OVER (PARTITION BY city) AS n_city
  FROM latest_record_per_link
  WHERE name <> '' AND city <> ''
), pieces AS (
  SELECT DISTINCT link, city, n_city, trim(piece, (SELECT characters FROM white_space)) AS category
  FROM (SELECT *, unnest(string_split(type, '、')) AS piece FROM places)
)
SELECT city, category,
       row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, category)::INTEGER AS rank,
       count(*) AS n_places, count(*) / n_city AS share
FROM pieces
WHERE category <> ''
GROUP BY city, category, n_city
QUALIFY rank <= 5
