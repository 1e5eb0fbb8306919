"""The revision log of a keyed table: its numbered folders and which ones a read must scan.

A revision is written to a staging folder and then committed, so readers never see a partial write.
Committed revisions are immutable. There are three kinds:

- *changes* holds the rows of a single upsert;
- a *fold* compacts all changes between the last snapshot and its own revision number;
- a *snapshot* holds the full table as of its revision number.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, max_by, struct
from pyspark.sql.types import StringType, StructType

from tickbars.folders import Folder
from tickbars.schemas import nullable_schema
from tickbars.workspace import empty_dataframe, unique_name

RevisionKind = Literal["changes", "fold", "snapshot"]

# Group changes into buckets ("shelf=" folders) so that listings don't grow with every batch.
_REVISIONS_PER_BUCKET = 128
_SHELF, _REVISION = "shelf=", "revision="
_REVISION_PARTITION_SCHEMA = nullable_schema(shelf=StringType(), revision=StringType())


class Revision(NamedTuple):
    number: int
    kind: RevisionKind
    path: str


@dataclass(frozen=True)
class RevisionLog:
    """The revisions under a table path. One writer appends changes while another may compact."""

    spark: SparkSession
    path: str

    def current(self) -> list[Revision]:
        """Return the latest snapshot, the latest fold after it, and all subsequent changes."""
        active: list[Revision] = []
        for kind in ("snapshot", "fold", "changes"):
            candidates = self._listed(kind, after=active[-1].number if active else -1)
            if kind == "changes":
                active += filter(self._is_committed, candidates)
            else:
                active += islice(filter(self._is_committed, reversed(candidates)), 1)
        return active

    def superseded(self) -> list[str]:
        """Return the paths of committed revisions that new reads no longer need."""
        revisions = [
            rev
            for kind in ("snapshot", "fold", "changes")
            for rev in self._listed(kind, -1)
        ]
        active = set(self.current())
        return [
            rev.path
            for rev in revisions
            if rev not in active and self._is_committed(rev)
        ]

    def next_number(self) -> int:
        return max((rev.number for rev in self.current()), default=-1) + 1

    def commit(self, staging_path: str, kind: RevisionKind, number: int) -> None:
        bucket = (
            f"changes-{number // _REVISIONS_PER_BUCKET:010d}"
            if kind == "changes"
            else kind
        )
        name = f"{_REVISION}{number:012d}-{unique_name()}"
        Folder(self.spark, staging_path).commit_to(
            f"{self.path}/{_SHELF}{bucket}/{name}"
        )

    def _is_committed(self, revision: Revision) -> bool:
        return Folder(self.spark, revision.path).is_committed

    def _listed(self, kind: RevisionKind, after: int) -> list[Revision]:
        buckets = [f"{_SHELF}{kind}"]
        if kind == "changes":
            first_bucket = (
                f"{_SHELF}changes-{(after + 1) // _REVISIONS_PER_BUCKET:010d}"
            )
            all_buckets = Folder(self.spark, self.path).names(f"{_SHELF}changes-")
            buckets = [bucket for bucket in all_buckets if bucket >= first_bucket]
        revisions = (
            Revision(_parse_revision_number(name), kind, f"{self.path}/{bucket}/{name}")
            for bucket in buckets
            for name in Folder(self.spark, f"{self.path}/{bucket}").names(_REVISION)
        )
        return [rev for rev in revisions if rev.number > after]


def write_to_staging(
    df: DataFrame, table_path: str, partition_by: str | None = None
) -> str:
    """Write rows to a new staging folder, which readers ignore, and return its path."""
    staging_path = f"{table_path}/_staged/{unique_name()}"
    df.write.parquet(staging_path, partitionBy=partition_by)
    return staging_path


def repartition_for_write(
    df: DataFrame, keys: Sequence[str], *partition_cols: str
) -> DataFrame:
    """Rebalance partitions by data size and sort each by key to enable data skipping on lookups."""
    return df.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, *keys
    )


def read_latest_rows(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    keys: Sequence[str],
    logs: Sequence[Sequence[Revision]],
) -> DataFrame:
    """Return the latest row for each key from revision logs with disjoint keys.

    Each log's first revision, usually a large snapshot, is not aggregated. Later revisions are
    deduplicated once, and the result is used both to exclude outdated rows and to replace them.
    """

    def scan(revisions: list[Revision]) -> DataFrame:
        read_schema = StructType([*schema, *_REVISION_PARTITION_SCHEMA])
        if not revisions:
            return empty_dataframe(spark, read_schema)
        reader = spark.read.schema(read_schema).option("basePath", table_path)
        return reader.parquet(*(rev.path for rev in revisions))

    base = scan([rev for log in logs for rev in log[:1]]).select(*schema.names)
    later_revisions = [rev for log in logs for rev in log[1:]]
    if not later_revisions:
        return base
    values = struct(*[name for name in schema.names if name not in keys])
    updates = (
        scan(later_revisions)
        .groupBy(*keys)
        .agg(max_by(values, "revision").alias("values"))
    )
    join_condition = [base[key].eqNullSafe(updates[key]) for key in keys]
    unchanged = (
        base.join(updates, join_condition, "left")
        .filter(isnull("values"))
        .select(base["*"])
    )
    return unchanged.unionByName(updates.select(*keys, "values.*"))


def _parse_revision_number(name: str) -> int:
    return int(name.removeprefix(_REVISION).partition("-")[0])
