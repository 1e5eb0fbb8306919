WITH stored_bars AS ({{store_compaction}})
{{serve_requested_bars}}
