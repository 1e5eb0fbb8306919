"""Print changed bars to the console so that operators can check that the job is running."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tickbars.operators.bars import DEFAULT_LATENESS_SECONDS, build_bars, with_watermark
from tickbars.operators.decoding import decode_valid_trades
from tickbars.printing import print_rows
from tickbars.sinks.batches import Batch, append_batch
from tickbars.streaming.runner import Output

MONITOR_TRIGGER = "30 seconds"


def show_changed_bars(bars: DataFrame, batch: Batch, most: int | None = None) -> None:
    """Print a batch's bars without truncating values, limited to the latest ``most`` rows if set.

    Spark's console sink would first collect the whole batch to the driver.
    """
    print(f"Bars changed by batch {batch.batch_id}:")
    print_rows(
        bars if most is None else bars.orderBy(desc("window_start"), "symbol"), most
    )


def bar_monitor(
    records: DataFrame, history_path: str | None = None, most: int | None = None
) -> Output:
    """Print each batch's changed bars, and append them to ``history_path`` if it is set."""

    def process_batch(bars: DataFrame, batch: Batch) -> None:
        show_changed_bars(bars, batch, most)
        if history_path:
            append_batch(bars, history_path, batch)

    live_bars = build_bars(
        with_watermark(decode_valid_trades(records), DEFAULT_LATENESS_SECONDS)
    )
    return Output.on_changes("monitor", live_bars, process_batch)
