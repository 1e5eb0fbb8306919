SELECT
    symbol AS record_key,
    row_number() OVER (PARTITION BY symbol ORDER BY file_name, line_no) AS send_order,
    price,
    quantity,
    trade_time,
    buyer_maker,
    trade_id,
    capture_time
FROM ({{parts/decoded_lines}})
WHERE symbol IS NOT NULL AND trade_time IS NOT NULL
