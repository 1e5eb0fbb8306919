SELECT
    field_name,
    lines AS records,
    lines - present AS nulls,
    100 * present / lines AS completeness_pct,
    present = lines AS clean
FROM (
    SELECT
        field_name,
        (SELECT count(*) FROM ({{parts/decoded_lines}})) AS lines,
        coalesce(sum(records) FILTER (value_kind <> 'null'), 0)::BIGINT AS present
    FROM ({{capture_schema_census}})
    GROUP BY field_name
)
