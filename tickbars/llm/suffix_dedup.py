"""Cross-document exact substring deduplication using longest-previous-factor (LPF) arrays.

A corpus-wide suffix array does not fit in memory, and shuffling every suffix would move many times
the input size. Identical windows have identical anchors (see ``anchors``), so suffixes can be
partitioned into buckets and sorted independently, and most need no sorting at all. Documents are
shuffled once, into groups of a few megabytes. Groups and buckets then exchange packed messages:

1. Groups send their 32-bit anchors, and buckets report which ones occur in multiple documents.
2. Groups send the segments for those anchors. Each bucket builds a suffix array over their
   windows, derives the LPF array, and returns the spans to remove.
3. Groups remove the spans from their texts.

Hashes are only used for routing; matches always compare the actual bytes. Three mechanisms limit
bucket skew from hot passages. A group with many copies of a segment sends it only for the first
document. The windows of a very frequent anchor are distributed individually. A bucket that still
exceeds its buffer limit flushes the results that are already final: anchors known to be frequent,
and fully matched segments.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickbars.llm.anchors import Segments, build_anchored_segments
from tickbars.llm.arrays import (
    to_binary_column,
    bounded_slices,
    run_start_mask,
    flatten_bytes,
    flatten_values,
    to_list_column,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from tickbars.llm.documents import doc_id, text_or_empty, with_text
from tickbars.llm.suffix_arrays import longest_previous_factors

_MESSAGE_SCHEMA = "target int, source int, body binary, content binary"
_REMOVAL_SCHEMA = "n_bytes long, spans array<struct<start long, length long>>, kept binary, mended string"
# Location of a segment or a run of matched windows. ``start`` is a byte offset within the group.
_LOCATION_DTYPE = np.dtype([("group", "<i4"), ("start", "<u4"), ("windows", "<u4")])
_HEADER_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("place", _LOCATION_DTYPE), ("lane", "u1")]
)
_UNIQUE, _SHARED, _FREQUENT = 0, 1, 2
# A bucket builds one suffix array per lane (sub-partition). A reserved lane carries known matches.
_LANES_PER_GROUP, _KNOWN_LANE = 16, 255
# Fewer buckets mean larger messages. A task fits this many groups' segments if all text is shared.
_GROUPS_PER_BUCKET = 4
_ANCHOR_BYTES_PER_TEXT_BYTE = 1
_SEGMENT_BYTES_PER_TEXT_BYTE = 6
_COPY_COUNT_THRESHOLD = 4
# Per-row overhead, counted so that many empty texts cannot produce an oversized group.
_ROW_BYTES = 128


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    group_bytes: int = 2**22,
    frequent_above: int = 2**14,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur under a lower ``doc_id``.

    Each output row has ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``start``
    and ``length`` in the UTF-8 text), ``kept`` (the remaining bytes) and ``document`` (the input
    row with its remaining text). Partial characters left at span boundaries are also dropped from
    that text. Matches are computed on the original input and never cross document boundaries.

    Null text is treated as empty and stays null. Texts are never truncated. Duplicates within a
    text or between rows with the same id are ignored, and each such row gets its own result. Rows
    with a null id are unchanged and excluded from matching. Empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    data = text_or_empty().cast("binary").alias("data")
    total_bytes = docs.agg(F.sum(octet_length(data) + _ROW_BYTES)).first()[0] or 0
    n_groups = max(1, math.ceil(total_bytes / group_bytes))
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(
        n_groups, max(math.ceil(n_groups / _GROUPS_PER_BUCKET), 2 * n_tasks)
    )

    # All three passes over ``groups`` reuse the same shuffle files.
    metadata = struct("*").withField("text", when(col("text").isNotNull(), ""))
    group = pmod(xxhash64(doc_id(), data), lit(n_groups)).cast("int").alias("group")
    keyed_df = docs.select(group, doc_id(), data, metadata.alias("document"))
    groups = keyed_df.groupBy("group")
    passthrough_schema = keyed_df.select("doc_id", "document").schema.toNullable()
    cut_schema = StructType([*passthrough_schema, *StructType.fromDDL(_REMOVAL_SCHEMA)])
    steps = _DedupSteps(
        width=min_bytes,
        n_buckets=n_buckets,
        n_lanes=_LANES_PER_GROUP * n_groups // n_buckets,
        anchor_bytes=group_bytes * _GROUPS_PER_BUCKET * _ANCHOR_BYTES_PER_TEXT_BYTE,
        segment_bytes=group_bytes * _GROUPS_PER_BUCKET * _SEGMENT_BYTES_PER_TEXT_BYTE,
        frequent_above=frequent_above,
        cut_schema=to_arrow_schema(cut_schema),
    )

    def apply_per_group(
        messages: DataFrame, step: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = groups.cogroup(messages.groupBy("target"))
        return cogrouped.applyInArrow(
            lambda key, left, right: step(key, left, right), schema
        )

    anchors = groups.applyInArrow(
        lambda key, rows: steps.send_anchors(key, rows), _MESSAGE_SCHEMA
    )
    anchor_labels = _apply_per_bucket(anchors, steps.rate_anchors)
    segments = apply_per_group(anchor_labels, steps.send_segments, _MESSAGE_SCHEMA)
    matches = _apply_per_bucket(segments, steps.find_matches)
    deduped_df = apply_per_group(matches, steps.cut_spans, cut_schema)

    document = col("document")
    text = coalesce("mended", col("kept").cast("string"))
    restored = document.withField("text", when(document["text"].isNotNull(), text))
    rewritten = when(F.size("spans") == 0, restored).otherwise(
        with_text(document, text, docs)
    )
    return deduped_df.select(
        "doc_id", "n_bytes", "spans", "kept", rewritten.alias("document")
    )


def _apply_per_bucket(messages: DataFrame, step: Callable) -> DataFrame:
    """Stream each bucket's batches to ``step``. Spark infers the iterator API from type hints."""

    def process_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return step(key, batches)

    return messages.groupBy("target").applyInArrow(process_bucket, _MESSAGE_SCHEMA)


class _DocumentGroup:
    """A group's documents, ordered deterministically across passes and task retries."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("data", "ascending")])
        self.data, self.offsets = flatten_bytes(self.docs["data"])
        self.doc_ids = self.docs["doc_id"].drop_null().to_numpy()

    def segments(self, width: int) -> Segments:
        """Return the segments of documents with a non-null id. Null ids sort last."""
        offsets = self.offsets[: len(self.doc_ids) + 1]
        return build_anchored_segments(self.data[: offsets[-1]], offsets, width)


@dataclass(frozen=True)
class _DedupSteps:
    """Executor-side deduplication steps, each applied to one group or one bucket."""

    width: int
    n_buckets: int
    n_lanes: int
    anchor_bytes: int
    segment_bytes: int
    frequent_above: int
    cut_schema: pa.Schema

    def send_anchors(self, key: tuple, docs: pa.Table) -> pa.Table:
        """Emit distinct anchors and, in a separate column, their document counts capped at 255."""
        segments = _DocumentGroup(docs).segments(self.width)
        keys = self._anchor_names(segments)
        order = np.argsort(keys)
        keys, row = keys[order], segments.row[order]
        starts = np.flatnonzero(run_start_mask(keys))
        counts = np.minimum(
            np.add.reduceat(run_start_mask(keys, row), starts, dtype=np.int64), 255
        )
        keys = keys[starts]
        return _build_messages(
            key, keys >> 32, keys.astype(np.uint32), counts.astype(np.uint8)
        )

    def rate_anchors(
        self, key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Reply to each message with one label per anchor: unique, shared or frequent."""
        pending = []
        size = 0
        limit = self.anchor_bytes
        frequent = np.empty(0, np.uint32)
        for messages in batches:
            if size > limit:
                buffered = pa.concat_batches(pending)
                replies, is_final, frequent = self._rate(key, buffered, frequent)
                yield from replies.filter(is_final).to_batches()
                pending = [buffered.filter(~is_final)]
                size = pending[0].nbytes
                limit = max(limit, 2 * size)
            pending.append(messages)
            size += messages.nbytes
        replies, _, _ = self._rate(key, pa.concat_batches(pending), frequent)
        yield from replies.to_batches()

    def send_segments(self, key: tuple, docs: pa.Table, messages: pa.Table) -> pa.Table:
        group = _DocumentGroup(docs)
        segments = group.segments(self.width)
        _, anchor_idx = np.unique(self._anchor_names(segments), return_inverse=True)
        labels = flatten_bytes(messages.sort_by("source")["body"])[0][anchor_idx]

        shared, duplicates = self._fold_copies(
            group, segments.select(labels == _SHARED)
        )
        outgoing = [self._post(key, group, shared), self._post_known(key, duplicates)]
        frequent, duplicates = self._fold_copies(
            group, segments.select(labels == _FREQUENT)
        )
        outgoing.append(self._post_known(key, duplicates))
        for batch_slice in bounded_slices(frequent.windows, 2**18):
            windows = frequent.select(batch_slice).single_windows(
                group.data, self.width
            )
            windows, duplicates = self._fold_copies(group, windows)
            outgoing += [
                self._post(key, group, windows),
                self._post_known(key, duplicates),
            ]
        return pa.concat_tables(outgoing)

    def find_matches(
        self, key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        headers = np.empty(0, _HEADER_DTYPE)
        text = np.empty(0, np.uint8)
        limit = self.segment_bytes
        for messages in batches:
            if headers.nbytes + text.nbytes > limit:
                locations, headers, text = self._search(headers, text)
                limit = max(limit, 2 * (headers.nbytes + text.nbytes))
                yield from _build_messages(
                    key, locations["group"], locations
                ).to_batches()
            headers = np.concatenate(
                [headers, _decompress_column(messages["body"]).view(_HEADER_DTYPE)]
            )
            text = np.concatenate([text, _decompress_column(messages["content"])])
        locations, _, _ = self._search(headers, text)
        yield from _build_messages(key, locations["group"], locations).to_batches()

    def cut_spans(self, key: tuple, docs: pa.Table, messages: pa.Table) -> pa.Table:
        group = _DocumentGroup(docs)
        locations = flatten_values(messages["body"], _LOCATION_DTYPE)[0]
        start, end = _merge_intervals(
            locations["start"], locations["windows"] + self.width - 1, group.offsets
        )
        span_offsets = np.searchsorted(start, group.offsets)
        start_in_doc = start - group.offsets[parent_indices(span_offsets)]
        spans = pa.StructArray.from_arrays(
            [start_in_doc, end - start], ["start", "length"]
        )

        bounds = np.concatenate(
            [[0], np.column_stack([start, end]).ravel(), [len(group.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        kept_offsets = group.offsets - sizes_to_offsets(end - start)[span_offsets]
        return pa.table(
            {
                "doc_id": group.docs["doc_id"],
                "document": group.docs["document"],
                "n_bytes": np.diff(group.offsets),
                "spans": to_list_column(spans, span_offsets),
                "kept": to_binary_column(group.data[keep_mask], kept_offsets),
                "mended": _repair_utf8_texts(group, start, end, span_offsets),
            }
        ).cast(self.cut_schema)

    def _anchor_names(self, segments: Segments) -> np.ndarray:
        """Return anchor keys: the bucket in the high 32 bits, the bucket-local id in the low 32."""
        return (
            segments.anchor >> 32
        ) % self.n_buckets << 32 | segments.anchor & 0xFFFFFFFF

    def _rate(
        self, key: tuple, messages: pa.RecordBatch, frequent: np.ndarray
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Return the replies, a mask of those that are final, and all ``frequent`` anchors."""
        anchors, offsets = flatten_values(messages["body"], np.uint32)
        distinct, inverse = np.unique(anchors, return_inverse=True)
        totals = np.bincount(inverse, flatten_bytes(messages["content"])[0])
        frequent = np.union1d(frequent, distinct[totals > self.frequent_above])
        labels = np.select(
            [np.isin(distinct, frequent), totals > 1], [_FREQUENT, _SHARED], _UNIQUE
        )
        labels = labels.astype(np.uint8)[inverse]
        replies = _build_messages(
            key, messages["source"].to_numpy()[parent_indices(offsets)], labels
        )
        return replies, np.minimum.reduceat(labels, offsets[:-1]) == _FREQUENT, frequent

    def _fold_copies(
        self, group: _DocumentGroup, segments: Segments
    ) -> tuple[Segments, Segments]:
        """Split into segments to send and later duplicates of those common within the group."""
        codes = (
            segments.contents(group.data, self.width)
            .dictionary_encode()
            .indices.to_numpy()
        )
        doc_ids = group.doc_ids[segments.row]
        is_duplicate = doc_ids > doc_ids[np.unique(codes, return_index=True)[1]][codes]
        is_duplicate &= np.bincount(codes)[codes] >= _COPY_COUNT_THRESHOLD
        return segments.select(~is_duplicate), segments.select(is_duplicate)

    def _post(self, key: tuple, group: _DocumentGroup, segments: Segments) -> pa.Table:
        segments = segments.select(
            np.argsort(self._anchor_names(segments) >> 32, kind="stable")
        )
        headers = _build_headers(
            key, segments, group.doc_ids[segments.row], segments.anchor % self.n_lanes
        )
        contents = segments.contents(group.data, self.width)
        return _compress_messages(
            _build_messages(key, self._anchor_names(segments) >> 32, headers, contents)
        )

    def _post_known(self, key: tuple, duplicates: Segments) -> pa.Table:
        headers = _build_headers(key, duplicates, 0, _KNOWN_LANE)
        return _compress_messages(
            _build_messages(key, headers["place"]["group"] % self.n_buckets, headers)
        )

    def _search(self, headers: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return match locations by group, and headers and text of segments not fully matched."""
        is_known = headers["lane"] == _KNOWN_LANE
        matches = [headers["place"][is_known]]
        headers = headers[~is_known]
        contents = to_binary_column(
            text, sizes_to_offsets(headers["place"]["windows"] + self.width - 1)
        )
        is_pending = np.ones(len(headers), bool)
        for lane in np.unique(headers["lane"]):
            lane_rows = np.flatnonzero(headers["lane"] == lane)
            runs, fully_matched = self._matched_runs(
                headers[lane_rows], contents.take(lane_rows)
            )
            matches.append(runs)
            is_pending[lane_rows[fully_matched]] = False
        locations = np.concatenate(matches)
        locations = locations[np.argsort(locations["group"], kind="stable")]
        return (
            locations,
            headers[is_pending],
            flatten_bytes(contents.filter(is_pending))[0],
        )

    def _matched_runs(
        self, headers: np.ndarray, contents: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the locations of runs of windows whose LPF equals the window width,
        and the indices of fully matched segments.
        """
        # Duplicate segments within a document are sorted once and share the result.
        codes = contents.dictionary_encode().indices.to_numpy()
        order = np.lexsort([headers["doc_id"], codes])
        headers, is_first = headers[order], run_start_mask(
            codes[order], headers["doc_id"][order]
        )
        n_windows = headers["place"]["windows"].astype(np.int64)

        text, offsets = flatten_bytes(contents.take(order[is_first]))
        starts = concat_ranges(offsets[:-1], n_windows[is_first])
        doc_ids = np.repeat(headers["doc_id"][is_first], n_windows[is_first])
        lpf = longest_previous_factors(
            text, starts, doc_ids, self.width, floor=self.width
        )
        lpf_starts = sizes_to_offsets(n_windows[is_first])[np.cumsum(is_first) - 1]
        is_match = (lpf == self.width)[concat_ranges(lpf_starts, n_windows)]

        window_offsets = sizes_to_offsets(n_windows)
        is_boundary = np.append(run_start_mask(is_match), True)
        is_boundary[window_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        run_starts = bounds[:-1][is_match[bounds[:-1]]]
        run_lengths = np.diff(bounds)[is_match[bounds[:-1]]]
        segment_idx = np.searchsorted(window_offsets, run_starts, "right") - 1
        runs = headers["place"][segment_idx]
        runs["start"] = runs["start"] + run_starts - window_offsets[segment_idx]
        runs["windows"] = run_lengths
        return runs, order[segment_idx[run_lengths == n_windows[segment_idx]]]


def _build_messages(
    key: tuple,
    targets: np.ndarray,
    records: np.ndarray,
    contents: pa.Array | np.ndarray | None = None,
) -> pa.Table:
    """Pack records and their contents into one message per run of equal ``targets``."""
    bounds = np.flatnonzero(np.append(run_start_mask(targets), True))
    if contents is None:
        contents = to_binary_column(np.empty(0, np.uint8), np.zeros_like(bounds))
    elif isinstance(contents, np.ndarray):
        contents = to_binary_column(contents, bounds)
    else:
        data, offsets = flatten_bytes(contents)
        contents = to_binary_column(data, offsets[bounds])
    return pa.table(
        {
            "target": targets[bounds[:-1]].astype(np.int32),
            "source": pa.repeat(key[0], len(bounds) - 1),
            "body": to_binary_column(records, bounds),
            "content": contents,
        }
    )


def _build_headers(key: tuple, segments: Segments, doc_ids, lanes) -> np.ndarray:
    headers = np.empty(len(segments.start), _HEADER_DTYPE)
    headers["doc_id"], headers["lane"] = doc_ids, lanes
    locations = headers["place"]
    locations["group"], locations["start"], locations["windows"] = (
        key[0].as_py(),
        *segments[1:3],
    )
    return headers


def _compress_messages(messages: pa.Table) -> pa.Table:
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed = {
        name: pa.array(map(compress, messages[name].to_numpy()), pa.binary())
        for name in ("body", "content")
    }
    return pa.table(
        {"target": messages["target"], "source": messages["source"], **compressed}
    )


def _decompress_column(column: pa.Array) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(
        b"".join(map(decompress, column.to_numpy(zero_copy_only=False))), np.uint8
    )


def _merge_intervals(
    starts: np.ndarray, sizes: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each text and return their starts and ends."""
    starts = starts.astype(np.int64)
    starts, ends = np.sort(starts), np.sort(starts + sizes)
    is_span_start = run_start_mask(np.searchsorted(text_offsets, starts, "right"))
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _repair_utf8_texts(
    group: _DocumentGroup, start: np.ndarray, end: np.ndarray, span_offsets: np.ndarray
) -> pa.Array:
    """Return the remaining text without partial characters, or null if no span splits one."""
    is_continuation = np.append(group.data, 0)[np.stack([start, end])] & 0xC0 == 0x80
    texts = [None] * group.docs.num_rows
    for row in np.unique(parent_indices(span_offsets)[is_continuation.any(axis=0)]):
        spans = slice(span_offsets[row], span_offsets[row + 1])
        kept_runs = zip(
            [group.offsets[row], *end[spans]], [*start[spans], group.offsets[row + 1]]
        )
        texts[row] = "".join(
            str(group.data[a:b], "utf-8", "ignore") for a, b in kept_runs
        )
    return pa.array(texts, pa.string())
