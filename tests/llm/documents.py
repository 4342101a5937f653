"""Helpers for building small document DataFrames. All texts are synthetic test data."""

import random
from collections import Counter
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import bag, create_df, get_executed_plan

# Added to every test table to catch name collisions with the operators' intermediate columns.
COLLIDING_COLUMNS = """
    _range component copy cutoffs digest document draw features fingerprint ids kept label leader
    n_words page passage probability rank row row_key score shard signals size spans start stratum
    tokens verdict words dotted.name
""".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random words, so texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    letters = (
        rng.choices(ascii_lowercase, k=rng.randint(2, 8)) for _ in range(num_words)
    )
    return " ".join(map("".join, letters))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "Grüße, ÉCOLE İstanbul 東京です 🙂\x00\u00a0\u2003 \ufeffend <|endoftext|>"),
    (6, random_text(6, 120)),
    (6, random_text(6, 120)),
    (7, random_text(6, 120)),
    (8, random_text(8, 90)),
    (8, random_text(9, 90)),
    (None, random_text(10, 80)),
    (None, None),
    (-11, random_text(11, 60_000)),
    (2**62, "x" * 200_000),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) rows, with null ``lang`` and colliding columns."""
    docs_df = create_df(spark, "doc_id bigint, text string", rows)
    null_string = F.lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.length("text").cast("long"),
    }
    return docs_df.withColumns(
        metadata_columns | {name: F.lit("clash") for name in COLLIDING_COLUMNS}
    )


def make_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, label bigint", rows)


def collect_ids_and_texts(docs_df: DataFrame) -> Counter:
    return bag(docs_df.select("doc_id", "text"))


def uses_python_udf(df: DataFrame) -> bool:
    plan = get_executed_plan(df)
    return any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
