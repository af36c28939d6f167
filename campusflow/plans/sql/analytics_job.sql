-- All six result tables, written fresh, in long form.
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
    SELECT 'honor_list' AS result_table, id AS key, name, year_of_study, CAST(gpa AS DOUBLE) AS gpa, CAST(NULL AS INTEGER) AS students_count
    FROM students WHERE NOT isnan(gpa) AND CAST(gpa AS DOUBLE) > 3.5
    UNION ALL
    SELECT 'passed_students' AS result_table, id AS key, name, year_of_study, CAST(CAST(trunc(greatest(least(CAST(gpa AS DOUBLE), 2147483647), -2147483648)) AS INTEGER) AS DOUBLE) AS gpa, CAST(NULL AS INTEGER) AS students_count
    FROM students WHERE NOT isnan(gpa) AND CAST(gpa AS DOUBLE) >= 1.5
    UNION ALL
    SELECT 'failed_students' AS result_table, id AS key, name, year_of_study, CAST(CAST(trunc(greatest(least(CAST(gpa AS DOUBLE), 2147483647), -2147483648)) AS INTEGER) AS DOUBLE) AS gpa, CAST(NULL AS INTEGER) AS students_count
    FROM students WHERE NOT isnan(gpa) AND CAST(gpa AS DOUBLE) < 1.5
    UNION ALL
    SELECT 'scholarship1_recipients' AS result_table, id AS key, name, year_of_study, CAST(CAST(trunc(greatest(least(CAST(gpa AS DOUBLE), 2147483647), -2147483648)) AS INTEGER) AS DOUBLE) AS gpa, CAST(NULL AS INTEGER) AS students_count
    FROM students WHERE NOT isnan(gpa) AND CAST(gpa AS DOUBLE) >= 3.5 AND CAST(gpa AS DOUBLE) <= 3.64
    UNION ALL
    SELECT 'scholarship2_recipients' AS result_table, id AS key, name, year_of_study, CAST(CAST(trunc(greatest(least(CAST(gpa AS DOUBLE), 2147483647), -2147483648)) AS INTEGER) AS DOUBLE) AS gpa, CAST(NULL AS INTEGER) AS students_count
    FROM students WHERE NOT isnan(gpa) AND CAST(gpa AS DOUBLE) > 3.64
    UNION ALL
    SELECT 'students_per_academic_year', CAST(coalesce(year_of_study, 0) AS INTEGER), CAST(NULL AS VARCHAR),
           CAST(NULL AS INTEGER), CAST(NULL AS DOUBLE), CAST(count(*) AS INTEGER)
    FROM student_store GROUP BY 2
)
SELECT * FROM fresh
