"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is written as Parquet to the cluster's shared storage and read back by the next stage, so
losing an executor never requires recomputing more than part of one stage.

All stages except the last preserve their input columns, regardless of name, and update ``n_chars``
when the text changes. Every stage returns an empty result for empty input and processes texts of
any length without truncation.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tickbars.llm.line_dedup import dedup_lines
from tickbars.llm.packing import pack_documents, explode_pieces
from tickbars.llm.quality_rules import filter_quality_documents
from tickbars.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, read_table
from tickbars.llm.simhash import drop_near_duplicates
from tickbars.llm.suffix_dedup import remove_repeated_passages
from tickbars.llm.vocabularies import vocabulary_path
from tickbars.session import build_session
from tickbars.workspace import new_folder_path, save_table, scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows and rows with a null ID or language are evaluated like any other row.
    """
    return filter_quality_documents(docs, read_table(spark, sf_dir, "labels"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the document with the lowest ID.

    No rows are dropped, even duplicates. Rows with null or empty text or a null ID are unchanged.
    """
    return dedup_lines(docs, min_documents=2, min_length=10).select("document.*")


def keep_one_per_near_copy_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash near-duplicate group, choosing the lowest ID.

    Null and empty texts form one group. A null-ID row is kept only if its group has only null IDs.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_shared_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in a document with a lower ID.

    No rows are dropped, even duplicates. Rows with null or empty text or a null ID are unchanged.
    """
    return remove_repeated_passages(docs, min_bytes=50).select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a 4,096-token sequence.

    Duplicate and null-ID rows are packed too. Null or empty text yields only the end token.
    """
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER)
    return explode_pieces(
        pack_documents(docs, tokenizer_path, PACKING_END_ID, capacity=4096)
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", keep_one_per_near_copy_group),
    ("suffix_array_dedup", remove_shared_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Only the final table is retained. It is written to ``output``, or to shared storage by default.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with scratch_folder(spark, "corpus") as scratch_dir:
        for name, stage in intermediate_stages:
            docs = save_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return save_table(
            last_stage(spark, docs, sf_dir), output or new_folder_path(spark, last_name)
        )


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, de-duplicate and pack a corpus.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="table of packed pieces to write")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables, arguments.output)
