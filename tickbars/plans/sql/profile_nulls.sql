WITH filled AS (
    UNPIVOT (SELECT count(*) AS total, count(COLUMNS(*)) FROM captured_trades)
    ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE filled
)
SELECT
    column_name,
    total - filled AS nulls,
    100 * filled / nullif(total, 0) AS completeness_pct,
    total = filled AS clean
FROM filled
