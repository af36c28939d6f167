-- Size and means of each GPA cohort; null and -1 are unknown.
WITH students AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY coalesce(year_of_study, 0) DESC, coalesce(CAST(gpa AS DOUBLE), 0) DESC, name ASC NULLS FIRST) AS rn
        FROM student_store)
    WHERE rn = 1
),
profiled AS (
    SELECT coalesce(CAST(gpa AS DOUBLE), 0) AS g, nullif(attendance, -1) AS attendance, nullif(income, -1) AS income,
           nullif(finished_credits, -1) AS credits,
           list_sum([CAST(v AS BIGINT) FOR v IN map_values(student_expenses) IF v IS NOT NULL]) AS expenses
    FROM students
    WHERE gpa IS NULL OR NOT isnan(gpa)
),
members AS (
    SELECT 'honor_list' AS cohort, * FROM profiled WHERE g > 3.5
    UNION ALL SELECT 'passed_students', * FROM profiled WHERE g >= 1.5
    UNION ALL SELECT 'failed_students', * FROM profiled WHERE g < 1.5
    UNION ALL SELECT 'scholarship1_recipients', * FROM profiled WHERE g BETWEEN 3.5 AND 3.64
    UNION ALL SELECT 'scholarship2_recipients', * FROM profiled WHERE g > 3.64
)
SELECT cohort, count(*) AS students, avg(attendance) AS mean_attendance, avg(income) AS mean_income,
       avg(credits) AS mean_credits, avg(expenses) AS mean_expenses
FROM members GROUP BY cohort
