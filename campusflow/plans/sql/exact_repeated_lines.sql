-- Line texts delivered two or more times, byte for byte.
SELECT min(line_id) AS first_line_id, count(*) AS copies
FROM student_lines
GROUP BY line
HAVING count(*) >= 2
