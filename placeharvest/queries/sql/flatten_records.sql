-- uses: current_entries, white_space
SELECT source_file, row_no, link, run_id,
       coalesce(poi.name, '') AS name,
       coalesce(poi.address.city, '') AS city,
       coalesce(poi.address.district, '') AS district,
       coalesce(poi.address.street, '') AS street,
       if(trim(poi.phone_number, (SELECT characters FROM white_space)) <> '无，',
          poi.phone_number, '') AS phone_number,
       coalesce(poi.type, '') AS type
FROM current_entries
WHERE status = 'ok'
