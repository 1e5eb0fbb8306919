CASE WHEN json_type(doc, '$.symbol') = 'VARCHAR' THEN doc ->> '$.symbol' END AS symbol,
CASE WHEN json_type(doc, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND isfinite(try_cast(doc ->> '$.price' AS DOUBLE))
    THEN try_cast(doc ->> '$.price' AS DOUBLE) END AS price,
CASE WHEN json_type(doc, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND isfinite(try_cast(doc ->> '$.quantity' AS DOUBLE))
    THEN try_cast(doc ->> '$.quantity' AS DOUBLE) END AS quantity,
CASE WHEN json_type(doc, '$.trade_time') IN ('BIGINT', 'UBIGINT')
    THEN try_cast(doc ->> '$.trade_time' AS BIGINT) END AS trade_time,
CASE WHEN json_type(doc, '$.buyer_maker') = 'BOOLEAN'
    THEN (doc ->> '$.buyer_maker') = 'true' END AS buyer_maker,
CASE WHEN json_type(doc, '$.trade_id') IN ('BIGINT', 'UBIGINT')
    THEN try_cast(doc ->> '$.trade_id' AS BIGINT) END AS trade_id,
CASE WHEN json_type(doc, '$.capture_time') IN ('BIGINT', 'UBIGINT')
    THEN try_cast(doc ->> '$.capture_time' AS BIGINT) END AS capture_time
