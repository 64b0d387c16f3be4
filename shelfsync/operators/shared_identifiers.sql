-- Numbers carried by two or more titles.
WITH numbers AS (SELECT DISTINCT title_id, TRY_CAST(NULLIF(regexp_extract(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *\z', 1), '') AS BIGINT) AS number FROM bib_control_numbers WHERE title_id IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *\z', 1), '') AS BIGINT) IS NOT NULL)
SELECT number, CAST(COUNT(*) AS BIGINT) AS title_count, list_sort(list(title_id)) AS title_ids FROM numbers GROUP BY number HAVING COUNT(*) >= 2
