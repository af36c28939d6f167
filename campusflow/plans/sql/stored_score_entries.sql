-- Stored scores maps as (subject, score) pairs numbered in subject order per row.
WITH entries AS (
    SELECT id, coalesce(year_of_study, 0) AS year_of_study,
           list_sort(map_entries(scores)) AS e
    FROM student_store
    WHERE scores IS NOT NULL
)
SELECT id, year_of_study, CAST(o AS INTEGER) AS ordinal, e[o].key AS subject, e[o].value AS score
FROM (SELECT id, year_of_study, e, generate_subscripts(e, 1) AS o FROM entries)
