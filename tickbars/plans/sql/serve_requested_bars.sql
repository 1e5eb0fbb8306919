SELECT
    request_id,
    item.symbol,
    from_first::INTEGER AS bar_no,
    item.* EXCLUDE (symbol, from_first, from_last)
FROM chart_requests AS request
JOIN ({{parts/served_items}}) AS item ON item.symbol = upper(request.symbol)
WHERE from_first <= 60
