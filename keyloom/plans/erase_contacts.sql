-- Lines of either contact table that hold the name as a whole word.
WITH l AS (SELECT 'email_lines' AS source, line_id, path, line_no, line FROM email_lines UNION ALL SELECT 'phone_lines', line_id, path, line_no, line FROM phone_lines)
SELECT DISTINCT source, line_id, path, line_no FROM l
WHERE regexp_matches(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '(^|[^\p{L}\p{Nd}\p{M}])frontdesk($|[^\p{L}\p{Nd}\p{M}])')
