-- Export files that yield no records: blank body, invalid JSON, or a root that is not an array.
SELECT batch_path,
       CASE WHEN trim(body, E' \t\n\r') = '' THEN 'empty'
            WHEN NOT json_valid(body) THEN 'malformed'
            ELSE 'not_array' END AS reason
FROM student_batches
WHERE trim(body, E' \t\n\r') = '' OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'
