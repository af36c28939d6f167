-- Every stored row as the analytics read it: null ints 0, null GPA 0.0, null collections empty,
-- null name and city kept.
SELECT coalesce(id, 0) AS id,
       coalesce(year_of_study, 0) AS year_of_study,
       coalesce(age, 0) AS age,
       coalesce(attendance, 0) AS attendance,
       coalesce(children, 0) AS children,
       city,
       coalesce(finished_credits, 0) AS finished_credits,
       coalesce(gpa, CAST(0.0 AS FLOAT)) AS gpa,
       coalesce(grades, CAST(MAP {} AS MAP(VARCHAR, VARCHAR))) AS grades,
       coalesce(health_conditions, CAST([] AS VARCHAR[])) AS health_conditions,
       coalesce(income, 0) AS income,
       coalesce(languages, CAST([] AS VARCHAR[])) AS languages,
       name,
       coalesce(scores, CAST(MAP {} AS MAP(VARCHAR, INTEGER))) AS scores,
       coalesce(siblings, 0) AS siblings,
       coalesce(student_expenses, CAST(MAP {} AS MAP(VARCHAR, INTEGER))) AS student_expenses
FROM student_store
