-- Contradictions between the result tables after the upsert rerun.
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
),
prior AS (
    SELECT cohort AS result_table, id AS key, name, year_of_study,
           CASE WHEN cohort = 'honor_list' THEN CAST(gpa AS DOUBLE) ELSE CAST(CAST(trunc(gpa) AS INTEGER) AS DOUBLE) END AS gpa,
           CAST(NULL AS INTEGER) AS students_count
    FROM cohort_rows_prior
    UNION ALL
    SELECT 'students_per_academic_year', year_of_study, NULL, NULL, NULL, students_count
    FROM year_counts_prior
),
final AS (
    SELECT * FROM fresh
    UNION ALL
    SELECT p.* FROM prior p
    WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.result_table = p.result_table AND f.key = p.key)
),
per_id AS (
    SELECT key,
           bool_or(result_table = 'honor_list') AS h,
           bool_or(result_table = 'passed_students') AS p,
           bool_or(result_table = 'failed_students') AS f,
           bool_or(result_table = 'scholarship1_recipients') AS s1,
           bool_or(result_table = 'scholarship2_recipients') AS s2
    FROM final WHERE result_table <> 'students_per_academic_year'
    GROUP BY key
)
SELECT 'passed_and_failed' AS check_name, CAST(count(*) FILTER (WHERE p AND f) AS BIGINT) AS violations FROM per_id
UNION ALL SELECT 'honor_not_passed', count(*) FILTER (WHERE h AND NOT p) FROM per_id
UNION ALL SELECT 'both_scholarships', count(*) FILTER (WHERE s1 AND s2) FROM per_id
UNION ALL SELECT 'scholarship_not_honor_or_passed', count(*) FILTER (WHERE (s1 OR s2) AND NOT p) FROM per_id
