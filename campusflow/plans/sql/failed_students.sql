-- failed_students: stored students (one row per id) meeting the cohort's GPA predicate.
WITH scanned AS (
    SELECT id, name, coalesce(year_of_study, 0) AS year_of_study,
           coalesce(gpa, CAST(0.0 AS FLOAT)) AS gpa
    FROM student_store
),
students AS (
    SELECT id, name, year_of_study, gpa FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY year_of_study DESC, CAST(gpa AS DOUBLE) DESC, name ASC NULLS FIRST) AS rn
        FROM scanned)
    WHERE rn = 1
)
SELECT id, name, year_of_study AS year_of_study, CAST(trunc(greatest(least(CAST(gpa AS DOUBLE), 2147483647), -2147483648)) AS INTEGER) AS gpa
FROM students
WHERE NOT isnan(gpa) AND CAST(gpa AS DOUBLE) < 1.5
