-- The characters that stripping removes, as one text.
SELECT string_agg(chr(code::INTEGER), '') AS characters
FROM range(9, 12289) AS codes(code)
WHERE code <= 13
   OR code BETWEEN 28 AND 32
   OR code BETWEEN 8192 AND 8202
   OR code IN (133, 160, 5760, 8232, 8233, 8239, 8287, 12288)
