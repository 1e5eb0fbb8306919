"""Skew-aware joins of rows to per-group summaries, so a hot key does not overload one task."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    to_json,
    try_divide,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tickbars.functions import any_of
from tickbars.workspace import checkpoint_with_metrics

BROADCAST_BYTES_SETTING = "spark.tickbars.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_FIELD_BYTES = 16


@dataclass(frozen=True)
class GroupSummary:
    """A checkpointed DataFrame with one row per group, along with its estimated size in bytes."""

    frame: DataFrame
    keys: list[str]
    weight: str
    measures: dict[str, Any]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], weight: str, **measures: Column
    ) -> "GroupSummary":
        """Eagerly checkpoint the summary and collect any extra aggregate ``measures`` over it.

        ``keys`` must uniquely identify a row. The ``weight`` column holds each group's row count.
        """
        checkpointed, metrics = checkpoint_with_metrics(
            df,
            total_bytes=coalesce(F.sum(_estimate_row_bytes(df)), lit(0)),
            total_weight=F.sum(weight),
            **measures,
        )
        return cls(checkpointed, list(keys), weight, metrics)

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its group's summary with an ``inner`` or ``left`` join.

        A summary within the broadcast limit is broadcast, so ``df`` is not shuffled. Otherwise only
        hot keys are broadcast: those whose share of rows is at least their share of the limit, so
        they fit within it together. The remaining groups are small enough to shuffle without skew.
        """
        max_bytes = int(
            df.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
            )
        )
        if self.measures["total_bytes"] <= max_bytes:
            return df.join(broadcast(self.frame), self.keys, how)

        row_share = try_divide(self.weight, lit(self.measures["total_weight"]))
        hot_groups = broadcast(
            self.frame.filter(row_share * max_bytes >= _estimate_row_bytes(self.frame))
        )
        non_skewed_rows = df.join(hot_groups, self.keys, "left_anti").dropna(
            subset=self.keys
        )
        joined = df.join(hot_groups, self.keys).unionByName(
            non_skewed_rows.join(self.frame, self.keys, how)
        )
        if how == "inner":
            return joined
        # Null join keys never match and can cause skew themselves, so these rows bypass the join.
        null_key_rows = df.filter(any_of(map(isnull, self.keys)))
        return joined.unionByName(null_key_rows, allowMissingColumns=True)


def _estimate_row_bytes(df: DataFrame) -> Column:
    return sum(_estimate_field_bytes(field) for field in df.schema)


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        content = col(field.name)
    elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
        content = to_json(field.name)
    else:
        return lit(_FIELD_BYTES)
    return coalesce(octet_length(content), lit(0)) + _FIELD_BYTES
