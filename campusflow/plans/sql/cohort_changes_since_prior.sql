-- Memberships that differ between the earlier run and the current students.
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
memberships AS (
    SELECT 'honor_list' AS cohort, id, year_of_study FROM students WHERE NOT isnan(gpa) AND CAST(gpa AS DOUBLE) > 3.5
    UNION ALL
    SELECT 'passed_students' AS cohort, id, year_of_study FROM students WHERE NOT isnan(gpa) AND CAST(gpa AS DOUBLE) >= 1.5
    UNION ALL
    SELECT 'failed_students' AS cohort, id, year_of_study FROM students WHERE NOT isnan(gpa) AND CAST(gpa AS DOUBLE) < 1.5
    UNION ALL
    SELECT 'scholarship1_recipients' AS cohort, id, year_of_study FROM students WHERE NOT isnan(gpa) AND CAST(gpa AS DOUBLE) >= 3.5 AND CAST(gpa AS DOUBLE) <= 3.64
    UNION ALL
    SELECT 'scholarship2_recipients' AS cohort, id, year_of_study FROM students WHERE NOT isnan(gpa) AND CAST(gpa AS DOUBLE) > 3.64
)
SELECT coalesce(m.cohort, p.cohort) AS cohort, coalesce(m.id, p.id) AS id,
       CASE WHEN p.id IS NULL THEN 'entered' ELSE 'left' END AS change
FROM (SELECT cohort, id FROM memberships) m
FULL OUTER JOIN (SELECT DISTINCT cohort, id FROM cohort_rows_prior) p
  ON m.cohort = p.cohort AND m.id = p.id
WHERE m.id IS NULL OR p.id IS NULL
