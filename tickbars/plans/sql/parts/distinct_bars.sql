SELECT DISTINCT
    (window_start AT TIME ZONE 'UTC')::DATE AS bar_date,
    * REPLACE (
        window_start AT TIME ZONE 'UTC' AS window_start,
        window_end AT TIME ZONE 'UTC' AS window_end
    )
FROM archived_bars
