"""Salted joins of rows to their group aggregates, for billions of groups with a few skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickbars.workspace import checkpoint_with_metrics

# With N buckets, only groups holding more than 1/N of all rows are salted, so fewer than N are.
_NUM_SAMPLING_BUCKETS = 2**16
_LEAST_SHARE = 64


@dataclass(frozen=True)
class SaltedGroups:
    """A checkpointed DataFrame with one row per group and the group size in ``n_rows``."""

    frame: DataFrame
    keys: list[str]
    measures: dict[str, Any]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], **metrics: Column
    ) -> "SaltedGroups":
        """Eagerly checkpoint the groups and collect any ``metrics``. Keys must be fixed-width."""
        checkpointed, observed = checkpoint_with_metrics(
            df, all_rows=F.sum("n_rows"), **metrics
        )
        return cls(checkpointed, list(keys), observed)

    def join_to(self, df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        """Inner-join ``df`` to the group aggregates, salting skewed keys.

        Rows of a large group are salted by the hash of ``salt_columns``, and its aggregates are
        replicated for each salt. Only skewed keys are broadcast: fewer than 65,536 at any scale.
        """
        rows_per_salt = max(
            (self.measures["all_rows"] or 0) // _NUM_SAMPLING_BUCKETS + 1, _LEAST_SHARE
        )
        n_salts = ceil(col("n_rows") / rows_per_salt)
        skewed_keys = self.frame.filter(n_salts > 1).select(
            *self.keys, n_salts.alias("_n_salts")
        )
        salt = pmod(xxhash64(*salt_columns), coalesce("_n_salts", lit(1)))
        salted = df.join(broadcast(skewed_keys), self.keys, "left").withColumn(
            "_salt", salt
        )
        replicated = self.frame.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*self.keys, "_salt"]).drop("_salt", "_n_salts")
