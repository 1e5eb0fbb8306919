"""DataFrame-to-DataFrame transformations.

All operators assume skewed data: one symbol, source or duplicate group may hold a third of the
rows. Groups are pre-aggregated before the shuffle, and each window covers a bounded number of rows
for any input. Shared helpers are in ``summaries``, ``quantiles`` and ``ordering``.
"""
