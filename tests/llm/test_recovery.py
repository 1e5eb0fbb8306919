"""Test that results are unchanged when shuffle files are lost mid-run, as on executor failure."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from py4j.protocol import Py4JJavaError

import corpus_pipeline
from tests.llm.corpora import to_multiset
from tickbars.llm import queries


@contextmanager
def losing_shuffle_files(spark):
    """Unregister each new shuffle's map outputs once, as soon as they are all written.

    This forces Spark to rerun the map stage. Yields the set of shuffle IDs lost so far.
    """
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    baseline_id = spark._jsc.sc().newShuffleId()
    lost_ids = set()
    stop_event = threading.Event()

    def unregister_if_complete(shuffle_id):
        try:
            if tracker.findMissingPartitions(shuffle_id).get().isEmpty():
                tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                lost_ids.add(shuffle_id)
        except Py4JJavaError:
            assert not tracker.containsShuffle(shuffle_id)

    def poll_shuffles():
        while not stop_event.wait(0.005):
            registered_ids = map(
                int, tracker.shuffleStatuses().keys().mkString(" ").split()
            )
            for shuffle_id in {
                sid for sid in registered_ids if sid > baseline_id
            } - lost_ids:
                unregister_if_complete(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(poll_shuffles)
        try:
            yield lost_ids
        finally:
            stop_event.set()
    future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.shared_line_removal,
        queries.nearest_vectors,
        queries.token_file_contents,
        queries.quality_verdicts,
        queries.packed_pieces,
        queries.toxicity_scores,
        queries.repeated_passage_removal,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, data_dir, query):
    expected = to_multiset(query(spark, data_dir))
    with losing_shuffle_files(spark) as lost_ids:
        assert to_multiset(query(spark, data_dir)) == expected
    assert lost_ids


@pytest.mark.parametrize(
    "query", [queries.unigram_token_counts, queries.piece_round_trips]
)
def test_tokenization_does_not_shuffle(spark, data_dir, query, capsys):
    query(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Exchange" not in plan
