first(price ORDER BY trade_time, trade_id NULLS FIRST, price NULLS FIRST) AS open,
max(price) AS high,
min(price) AS low,
last(price ORDER BY trade_time, trade_id NULLS FIRST, price NULLS FIRST) AS close,
sum(quantity) AS volume,
count(*) AS trade_count,
sum(price * quantity) / nullif(sum(quantity), 0) AS vwap,
avg(price) AS avg_price
