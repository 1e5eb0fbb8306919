SELECT *, {{parts/trade_fields}}
FROM (
    SELECT *, {{parts/whole_object}} AS doc
    FROM (SELECT *, line_text AS text FROM capture_lines WHERE regexp_matches(line_text, '\S'))
)
