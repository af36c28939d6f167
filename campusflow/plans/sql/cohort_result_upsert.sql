-- passed_students rows upserted into the earlier run's passed_students rows.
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
),
fresh AS (
    SELECT id, name, CAST(year_of_study AS VARCHAR) AS year_of_study, CAST(trunc(greatest(least(CAST(gpa AS DOUBLE), 2147483647), -2147483648)) AS INTEGER) AS gpa
    FROM students
    WHERE NOT isnan(gpa) AND CAST(gpa AS DOUBLE) >= 1.5
)
SELECT id, name, year_of_study, CAST(gpa AS DOUBLE) AS gpa FROM fresh
UNION ALL
SELECT id, name, CAST(year_of_study AS VARCHAR), CAST(CAST(trunc(gpa) AS INTEGER) AS DOUBLE)
FROM cohort_rows_prior
WHERE cohort = 'passed_students' AND id NOT IN (SELECT id FROM fresh)
