-- One row per element of every export file whose body is a JSON array, with its JSON kind.
WITH arrays AS (
    SELECT batch_path, CAST(body AS JSON) AS doc
    FROM student_batches
    WHERE trim(body, E' \t\n\r') <> '' AND json_valid(body) AND json_type(body) = 'ARRAY'
),
elements AS (
    SELECT batch_path, doc, unnest(range(CAST(json_array_length(doc) AS BIGINT))) AS position
    FROM arrays
)
SELECT batch_path, CAST(position AS BIGINT) AS position,
       CASE json_type(doc, '$[' || position || ']')
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS element_type
FROM elements
