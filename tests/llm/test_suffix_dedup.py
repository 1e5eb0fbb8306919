import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import (
    to_multiset,
    frame,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tickbars.llm import queries, suffix_dedup
from tickbars.llm.anchors import build_anchored_segments
from tickbars.llm.arrays import sizes_to_offsets, concat_ranges
from tickbars.llm.suffix_arrays import longest_previous_factors, build_suffix_array
from tickbars.llm.suffix_dedup import remove_repeated_passages
from tickbars.session import default_settings

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"a" * 8, bytes(4)])
).map(b"".join)


def collect_dedup_results(docs, **options):
    rows = remove_repeated_passages(docs, **options).collect()
    return to_multiset(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def test_query_matches_brute_force(spark, data_dir, recorded):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in plain.remove_shared_passages(recorded)
    ]
    assert to_multiset(
        queries.repeated_passage_removal(spark, data_dir)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "options",
    [{}, {"group_bytes": 20_000}, {"group_bytes": 50_000, "frequent_above": 3}],
)
def test_handles_edge_cases_frequent_passages_and_periodic_texts(spark, options):
    passage = generate_text(0, 30)
    digits = "".join(map(str, range(100)))
    rows = [
        *make_edge_case_rows(),
        *(
            (n, f"{generate_text(n, n % 7)} {passage[n % 11 :]} {generate_text(-n, 5)}")
            for n in range(1000, 1200)
        ),
        *((n, generate_text(7, 80)) for n in range(2000, 2100)),
        (1, digits[:50]),
        (2, digits[:49]),
        (3, digits[:50] + digits[:50]),
        (4, digits[60:90]),
        (5, digits[90:120]),
        (6, digits[60:120]),
        (7, "ab" * 40_000),
        (8, "x" + "ba" * 300 + "y" * 300),
        (9, "\0" * 60),
        (10, "\0" * 51),
        (300, generate_text(200, 40_000)[5000:]),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    assert collect_dedup_results(docs, **options) == to_multiset(
        plain.remove_shared_passages(rows)
    )


@pytest.mark.parametrize("width", [8, 13, 17])
def test_many_short_overlapping_matches(spark, width):
    rng = random.Random(width)
    rows = [
        (n // 2, "".join(rng.choices("ab", k=rng.randrange(90)))) for n in range(200)
    ]
    actual = collect_dedup_results(
        frame(spark, rows), min_bytes=width, group_bytes=1000, frequent_above=40
    )
    assert actual == to_multiset(plain.remove_shared_passages(rows, width))


def test_bucket_overflow_preserves_all_matches(spark, monkeypatch):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("ab", k=40)) + "c" * (n % 30)) for n in range(200)]
    monkeypatch.setattr(suffix_dedup, "_SEGMENT_BYTES_PER_TEXT_BYTE", 0)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = collect_dedup_results(
            frame(spark, rows), min_bytes=12, group_bytes=3000
        )
    assert actual == to_multiset(plain.remove_shared_passages(rows, 12))


def test_early_anchor_classification_preserves_all_matches(spark, monkeypatch):
    rows = [
        (n, generate_text(0, 20) + (generate_text(n // 80, 15) if n % 40 == 1 else ""))
        for n in range(300)
    ]
    monkeypatch.setattr(suffix_dedup, "_ANCHOR_BYTES_PER_TEXT_BYTE", 0)
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = collect_dedup_results(
            frame(spark, rows), group_bytes=3000, frequent_above=20
        )
    assert actual == to_multiset(plain.remove_shared_passages(rows))


def test_bucket_buffer_stays_bounded_when_all_groups_share_an_anchor():
    limits = {"anchor_bytes": 200, "segment_bytes": 0, "frequent_above": 5}
    steps = suffix_dedup._DedupSteps(
        width=50, n_buckets=1, n_lanes=1, cut_schema=None, **limits
    )
    requests = {group: [7] for group in range(500)} | {0: [7, 8, 9], 499: [7, 8]}
    responses = {}

    def generate_request_batches():
        for group, anchors in requests.items():
            assert group - len(responses) < 20
            body = np.array(anchors, np.uint32).tobytes()
            counts = b"\1" * len(anchors)
            yield pa.record_batch(
                {"source": [group], "body": [body], "content": [counts]}
            )

    for batch in steps.rate_anchors((pa.scalar(0),), generate_request_batches()):
        responses.update(zip(batch["target"].to_pylist(), batch["body"].to_pylist()))
    assert responses == dict.fromkeys(requests, b"\2") | {0: b"\2\1\0", 499: b"\2\1"}


def test_partial_utf8_characters_are_dropped_from_text(spark):
    shared = generate_text(0, 20)
    docs = frame(spark, [(1, f"ä{shared}é"), (2, f"<Ĥ{shared}è>"), (3, None)])
    first, later, empty = sorted(remove_repeated_passages(docs).collect())
    assert (later.kept, later.document.text) == (b"<\xc4\xa8>", "<>")
    assert (first.document.text, empty.document.text) == (f"ä{shared}é", None)


def test_texts_are_shuffled_once(spark, data_dir):
    result = queries.repeated_passage_removal(spark, data_dir)
    result.collect()
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)


def test_empty_input(spark):
    assert remove_repeated_passages(frame(spark, [])).collect() == []


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(1, 20), st.randoms(use_true_random=False))
def test_suffix_and_factor_arrays(text, depth, rng):
    text += b"a" * depth
    prefixes = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(prefixes))

    def common_prefix_length(left, right):
        return len(os.path.commonprefix([left, right]))

    suffix_array, lcp = build_suffix_array(data, starts, depth)
    ordered_prefixes = [prefixes[start] for start in suffix_array]
    assert ordered_prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        0,
        *map(common_prefix_length, ordered_prefixes, ordered_prefixes[1:]),
    ]

    positions = [rng.randrange(9) for _ in prefixes]
    pairs = list(zip(positions, prefixes))
    assert longest_previous_factors(
        data, starts, np.array(positions), depth
    ).tolist() == [
        max(
            (
                common_prefix_length(prefix, other)
                for other_pos, other in pairs
                if other_pos < position
            ),
            default=0,
        )
        for position, prefix in pairs
    ]


@given(st.lists(REPETITIVE_BYTES_STRATEGY), st.integers(8, 50))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, width
):
    data = b"".join(texts)
    offsets = sizes_to_offsets(np.array(list(map(len, texts))))
    segments = build_anchored_segments(np.frombuffer(data, np.uint8), offsets, width)
    starts = concat_ranges(segments.start, segments.windows).tolist()
    assert starts == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - width + 1)
    ]
    windows = [data[start : start + width] for start in starts]
    anchors = np.repeat(segments.anchor, segments.windows)
    assert len(set(zip(windows, anchors))) == len(set(windows))
