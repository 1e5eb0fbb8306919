SELECT
    *,
    CASE WHEN json_type(doc, '$.product_id') = 'VARCHAR'
        THEN doc ->> '$.product_id' END AS product_id,
    CASE WHEN regexp_full_match(doc ->> '$.price', '[-+0-9.eE]+')
            AND isfinite(try_cast(doc ->> '$.price' AS DOUBLE))
        THEN try_cast(doc ->> '$.price' AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(doc ->> '$.size', '[-+0-9.eE]+')
            AND isfinite(try_cast(doc ->> '$.size' AS DOUBLE))
        THEN try_cast(doc ->> '$.size' AS DOUBLE) END AS quantity,
    CASE WHEN regexp_full_match(doc ->> '$.time', '[-0-9]{10}T[:.0-9]+(Z|[-+][:0-9]+)')
        THEN epoch_us(try_cast(doc ->> '$.time' AS TIMESTAMPTZ)) // 1000 END AS trade_time,
    (doc ->> '$.side') = 'sell' AS buyer_maker,
    CASE WHEN json_type(doc, '$.trade_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.trade_id' AS BIGINT) END AS trade_id
FROM ({{parts/typed_messages}})
