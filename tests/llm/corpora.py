"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import create_map, length, lit, timestamp_seconds

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row_key document group data kept ids lines line position positions fingerprint root n_rows "
    "n_words n_tokens stratum rungs spans start offset score terms toxic quality _salt copy_number"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "a",
    "two words",
    "  Leading, and   TRAILING spaces.  ",
    "It's 12345 o'clock!?\n\nNew\nline \n end\n",
    "Élan ÀÉÎ straße İ ΣΊΣΥΦΟΣ é ́x",
    "no break   thin  space　 wide\u0085 next",
    "日本語のテキスト。 🙂🙂 \U000e0041 \x00 �",
    "marks ▁ of▁▁spaces <s> </s> <unk> <0x41>",
    "special <|endoftext|> token<|startoftext|>.",
    " " * 70 + "x" * 300,
]


def generate_text(seed, n_words):
    """Generate sentences of random words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo wu ön é".split()
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


def make_edge_case_rows():
    """Return edge-case and very long texts, duplicate rows, and duplicate, extreme and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, generate_text(200, 40_000)),
        (201, generate_text(201, 60)),
        (201, generate_text(201, 60)),
        (201, generate_text(202, 60)),
        (203, generate_text(201, 60)),
        (-(2**63), generate_text(204, 40)),
        (2**63 - 1, generate_text(204, 40)),
        (None, generate_text(201, 60)),
        (None, generate_text(205, 30)),
        (None, None),
    ]


def frame(spark, rows, schema="doc_id long, text string", partitions=3):
    names = [column.split()[0] for column in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema)
    table = pa.table([pa.array(column) for column in zip(*rows)], names=names)
    return spark.createDataFrame(table, schema).repartition(partitions)


def with_conflicting_columns(docs):
    extra_columns = {name: lit(name) for name in (*CONFLICTING_COLUMNS, "odd.name")}
    tags = create_map(lit("seen"), timestamp_seconds(lit(0)))
    return docs.withColumns(
        {"n_chars": length("text").cast("long"), "tags": tags, **extra_columns}
    )


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
