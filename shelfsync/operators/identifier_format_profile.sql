-- Rows and titles per spelling class of control numbers.
SELECT format_class, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT title_id) AS BIGINT) AS title_count FROM (
    SELECT title_id, CASE WHEN control_number IS NULL THEN 'null'
                          WHEN TRY_CAST(NULLIF(regexp_extract(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\) *([+-]?[0-9]+) *\z', 1), '') AS BIGINT) IS NOT NULL THEN 'valid'
                          WHEN regexp_matches(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\)') THEN 'invalid_prefixed'
                          ELSE 'other' END AS format_class
    FROM bib_control_numbers) GROUP BY format_class
