-- Fresh per-year counts replace the earlier run's rows by year; other years remain.
WITH fresh AS (
    SELECT CAST(coalesce(year_of_study, 0) AS INTEGER) AS year_of_study,
           CAST(count(*) AS INTEGER) AS students_count
    FROM student_store GROUP BY 1
)
SELECT year_of_study, students_count FROM fresh
UNION ALL
SELECT year_of_study, students_count FROM year_counts_prior
WHERE year_of_study NOT IN (SELECT year_of_study FROM fresh)
