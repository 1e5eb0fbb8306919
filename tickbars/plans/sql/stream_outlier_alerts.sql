SELECT
    topic,
    partition_no,
    record_offset,
    symbol,
    trade_id,
    price,
    if(price < lower_fence, 'low', 'high') AS breach,
    if(price < lower_fence, lower_fence, upper_fence) AS fence
FROM ({{parts/decoded_topic}})
JOIN ({{parts/price_fences}}) USING (symbol)
WHERE price < lower_fence OR price > upper_fence
