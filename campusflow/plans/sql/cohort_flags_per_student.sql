-- One row per stored student with an independent flag per cohort.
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
SELECT id, year_of_study, gpa,
       NOT isnan(gpa) AND CAST(gpa AS DOUBLE) > 3.5 AS honor,
       NOT isnan(gpa) AND CAST(gpa AS DOUBLE) >= 1.5 AS passed,
       NOT isnan(gpa) AND CAST(gpa AS DOUBLE) < 1.5 AS failed,
       NOT isnan(gpa) AND CAST(gpa AS DOUBLE) >= 3.5 AND CAST(gpa AS DOUBLE) <= 3.64 AS scholarship33,
       NOT isnan(gpa) AND CAST(gpa AS DOUBLE) > 3.64 AS scholarship50
FROM students
