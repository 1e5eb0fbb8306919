count(*) AS prices,
list(price ORDER BY price)[(count(*) + 3) // 4] AS q1,
list(price ORDER BY price)[(count(*) + 1) // 2] AS median,
list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS q3,
q3 - q1 AS iqr,
q1 - 1.5 * (q3 - q1) AS lower_fence,
q3 + 1.5 * (q3 - q1) AS upper_fence
