-- Numbers written in two or more raw spellings.
SELECT number, CAST(COUNT(DISTINCT control_number) AS BIGINT) AS spelling_count, CAST(COUNT(DISTINCT title_id) AS BIGINT) AS title_count
FROM (SELECT title_id, control_number, TRY_CAST(NULLIF(regexp_extract(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *\z', 1), '') AS BIGINT) AS number FROM bib_control_numbers) WHERE number IS NOT NULL
GROUP BY number HAVING COUNT(DISTINCT control_number) >= 2
