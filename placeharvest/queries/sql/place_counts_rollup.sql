-- uses: latest_record_per_link
SELECT (3 - bit_count(grouping(city, district, type)))::INTEGER AS level, city, district, type,
       count(*) AS n_places,
       count(*) FILTER (phone_number <> '') AS n_with_phone,
       count(DISTINCT name) AS n_names
FROM latest_record_per_link
WHERE name <> ''
GROUP BY ROLLUP (city, district, type)
