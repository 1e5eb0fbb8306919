{{parts/distinct_bars}}
