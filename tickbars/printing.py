"""Print DataFrames of any size without collecting all rows at once as ``DataFrame.show`` would."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, make_valid_utf8

_SEPARATOR = " | "


def print_rows(df: DataFrame, max_rows: int | None = None) -> None:
    """Print a header and all rows without truncation, fetching one partition at a time.

    If ``max_rows`` is set, print at most that many rows, followed by the number omitted.
    """
    cells = [coalesce(df[name].cast("string"), lit("null")) for name in df.columns]
    lines = df.select(make_valid_utf8(concat_ws(_SEPARATOR, *cells)))
    print(*df.columns, sep=_SEPARATOR)
    for (line,) in (
        lines if max_rows is None else lines.limit(max_rows)
    ).toLocalIterator():
        print(line)
    if max_rows is not None and (omitted_count := df.count() - max_rows) > 0:
        print(f"... and {omitted_count} more")
