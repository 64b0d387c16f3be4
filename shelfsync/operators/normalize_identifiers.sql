-- Valid numbers per title: prefix in any ASCII case, optional sign and digits, space padding, fits BIGINT.
WITH numbers AS (SELECT DISTINCT title_id, TRY_CAST(NULLIF(regexp_extract(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *\z', 1), '') AS BIGINT) AS number FROM bib_control_numbers WHERE title_id IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *\z', 1), '') AS BIGINT) IS NOT NULL)
SELECT title_id, number FROM numbers
