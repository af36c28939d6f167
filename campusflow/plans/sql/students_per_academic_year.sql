-- Head count per academic year over every stored row (a null year counts as 0).
SELECT CAST(coalesce(year_of_study, 0) AS INTEGER) AS year_of_study,
       CAST(count(*) AS INTEGER) AS students_count
FROM student_store
GROUP BY 1
ORDER BY 1
