-- uses: flatten_records
WITH lines AS (
  SELECT source_file, row_no, array_to_string([
    if(regexp_matches(value, '[,"\r\n]'), '"' || replace(value, '"', '""') || '"', value)
    FOR value IN [name, city, district, street, phone_number, type]
  ], ',') || chr(13) || chr(10) AS line
  FROM flatten_records
), files AS (
  SELECT source_file, count(*) AS n_records,
         chr(65279) || 'name,city,district,street,phone_number,type' || chr(13) || chr(10)
           || string_agg(line, '' ORDER BY row_no) AS content
  FROM lines
  GROUP BY source_file
)
SELECT source_file, n_records, strlen(content) AS n_bytes, sha256(content) AS sha256
FROM files
