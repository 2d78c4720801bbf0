-- uses: flatten_records
SELECT source_file, field, count(*) AS n_records,
       count(*) FILTER (value <> '') AS n_filled,
       count(*) FILTER (contains(value, chr(65533))) AS n_garbled,
       count(*) FILTER (value <> '') / count(*) AS fill_rate
FROM flatten_records
UNPIVOT (value FOR field IN (name, city, district, street, phone_number, type))
GROUP BY source_file, field
