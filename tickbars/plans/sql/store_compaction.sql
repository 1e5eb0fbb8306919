SELECT * EXCLUDE (batch_no)
FROM (SELECT NULL::BIGINT AS batch_no, * FROM main.stored_bars UNION ALL BY NAME FROM store_upserts)
QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_no DESC NULLS LAST) = 1
