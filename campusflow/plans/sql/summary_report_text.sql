-- Total head count line, then one line per academic year in ascending order.
WITH per_year AS (
    SELECT coalesce(year_of_study, 0) AS year_of_study, count(*) AS c
    FROM student_store GROUP BY 1
)
SELECT CAST(1 AS INTEGER) AS line_no,
       'The number of students is: ' || CAST((SELECT count(*) FROM student_store) AS VARCHAR) AS text
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY year_of_study) AS INTEGER),
       'Year: ' || CAST(year_of_study AS VARCHAR) || ', Students Count: ' || CAST(c AS VARCHAR)
FROM per_year
