-- Intake lines that are blank or not valid JSON, with the reason.
SELECT line_id, src_path, line_no,
       CASE WHEN trim(line, E' \t\n\r\x0B\x0C') = '' THEN 'blank' ELSE 'malformed' END AS reason
FROM student_lines
WHERE trim(line, E' \t\n\r\x0B\x0C') = '' OR NOT json_valid(line)
