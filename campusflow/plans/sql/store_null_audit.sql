-- Per stored column: null rows, rows holding the ingest default, total rows.
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS nulls,
       count(*) FILTER (WHERE id = -1) AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'year_of_study' AS column_name, count(*) FILTER (WHERE year_of_study IS NULL) AS nulls,
       count(*) FILTER (WHERE year_of_study = -1) AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'age' AS column_name, count(*) FILTER (WHERE age IS NULL) AS nulls,
       count(*) FILTER (WHERE age = -1) AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'attendance' AS column_name, count(*) FILTER (WHERE attendance IS NULL) AS nulls,
       count(*) FILTER (WHERE attendance = -1) AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'children' AS column_name, count(*) FILTER (WHERE children IS NULL) AS nulls,
       count(*) FILTER (WHERE children = -1) AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS nulls,
       count(*) FILTER (WHERE city = '') AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'finished_credits' AS column_name, count(*) FILTER (WHERE finished_credits IS NULL) AS nulls,
       count(*) FILTER (WHERE finished_credits = -1) AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'gpa' AS column_name, count(*) FILTER (WHERE gpa IS NULL) AS nulls,
       count(*) FILTER (WHERE CAST(gpa AS DOUBLE) = -1.0) AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'grades' AS column_name, count(*) FILTER (WHERE grades IS NULL) AS nulls,
       count(*) FILTER (WHERE cardinality(grades) = 0) AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'health_conditions' AS column_name, count(*) FILTER (WHERE health_conditions IS NULL) AS nulls,
       count(*) FILTER (WHERE len(health_conditions) = 0) AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'income' AS column_name, count(*) FILTER (WHERE income IS NULL) AS nulls,
       count(*) FILTER (WHERE income = -1) AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'languages' AS column_name, count(*) FILTER (WHERE languages IS NULL) AS nulls,
       count(*) FILTER (WHERE len(languages) = 0) AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS nulls,
       count(*) FILTER (WHERE name = '') AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'scores' AS column_name, count(*) FILTER (WHERE scores IS NULL) AS nulls,
       count(*) FILTER (WHERE cardinality(scores) = 0) AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'siblings' AS column_name, count(*) FILTER (WHERE siblings IS NULL) AS nulls,
       count(*) FILTER (WHERE siblings = -1) AS defaults, count(*) AS rows
FROM student_store
UNION ALL
SELECT 'student_expenses' AS column_name, count(*) FILTER (WHERE student_expenses IS NULL) AS nulls,
       count(*) FILTER (WHERE cardinality(student_expenses) = 0) AS defaults, count(*) AS rows
FROM student_store
