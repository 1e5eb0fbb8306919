WITH fields AS (
    SELECT file_name, field.key AS field_name, field.type
    FROM ({{parts/decoded_lines}}) AS line, json_each(line.doc) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY file_name, line_no, field.key)
)
SELECT
    field_name,
    CASE type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'DOUBLE' THEN 'float'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        ELSE lower(type)
    END AS value_kind,
    count(*) AS records,
    count(DISTINCT file_name) AS files,
    min(file_name) AS first_file
FROM fields
GROUP BY ALL
