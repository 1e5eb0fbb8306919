WITH counts AS (
    SELECT fences.*, count(*) FILTER (price < lower_fence OR price > upper_fence) AS outliers
    FROM ({{parts/price_fences}}) AS fences
    JOIN ({{parts/finite_trades}}) USING (symbol)
    GROUP BY ALL
)
SELECT *, sum(outliers) OVER ()::BIGINT AS total_outliers FROM counts
