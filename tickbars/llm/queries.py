"""Queries that run each operator with its production settings on the tables in a data directory.

The queries return digests and counts instead of full texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tickbars.llm.arrays import ID_TYPE
from tickbars.llm.documents import text_or_empty
from tickbars.llm.line_dedup import dedup_lines
from tickbars.llm.packing import pack_documents, explode_pieces
from tickbars.llm.piece_codec import encode_documents
from tickbars.llm.quality_rules import evaluate_quality
from tickbars.llm.simhash import find_near_duplicate_groups
from tickbars.llm.suffix_dedup import remove_repeated_passages
from tickbars.llm.token_counts import count_tokens
from tickbars.llm.token_files import read_token_files, write_token_files
from tickbars.llm.top_k_search import quantize, top_k_search
from tickbars.llm.toxicity import fit_toxicity
from tickbars.llm.vocabularies import vocabulary_path
from tickbars.workspace import new_folder_path

FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (within 2 bits)."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return line counts and a digest of the kept text."""
    deduplicated = dedup_lines(
        _read_texts(spark, data_dir), min_documents=2, min_length=10
    )
    digest = sha2(text_or_empty("document.text"), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding, ranked by integer inner product."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and checksum each document's token ids."""
    path = new_folder_path(spark, "tokens")
    write_token_files(
        _read_texts(spark, data_dir), path, vocabulary_path(FILE_TOKENIZER), FILE_END_ID
    )
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's calibrated rules."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    results = evaluate_quality(docs, labels).drop("row_key")
    return results.withColumn("failed_rules", array_join("failed_rules", ","))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each document or piece's position."""
    tokenizer = vocabulary_path(PACKING_TOKENIZER)
    sequences = pack_documents(
        _read_texts(spark, data_dir), tokenizer, PACKING_END_ID, capacity=4096
    )
    return explode_pieces(sequences).drop("ids")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most probable unigram segmentation."""
    return count_tokens(_read_texts(spark, data_dir), vocabulary_path(PIECE_MODEL))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    model = vocabulary_path(PIECE_MODEL)
    return encode_documents(
        _read_texts(spark, data_dir), model, decode_again=True
    ).select(
        "doc_id",
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout's labels."""
    docs = _read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scored = fit_toxicity(docs, labels.filter(~_is_holdout())).score(docs)
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop passages seen in earlier documents and return counts and a digest of the kept text."""
    return remove_repeated_passages(_read_texts(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
