-- Scores behind each letter grade per academic year and subject.
WITH students AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id
            ORDER BY coalesce(year_of_study, 0) DESC, coalesce(CAST(gpa AS DOUBLE), 0) DESC, name ASC NULLS FIRST) AS rn
        FROM student_store)
    WHERE rn = 1
),
grades AS (
    SELECT id, coalesce(year_of_study, 0) AS year_of_study, unnest(map_entries(grades)) AS g FROM students
),
scores AS (
    SELECT id, unnest(map_entries(scores)) AS s FROM students
)
SELECT year_of_study, g.key AS subject, g.value AS grade, count(*) AS students,
       avg(s.value) AS mean_score, min(s.value) AS min_score, max(s.value) AS max_score
FROM grades JOIN scores ON grades.id IS NOT DISTINCT FROM scores.id AND g.key = s.key
WHERE g.value IS NOT NULL AND s.value <> -1
GROUP BY ALL
