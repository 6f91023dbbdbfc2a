"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailtremor.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS ",
    "!!! ??? ...",
    "ÉCOLE école İ ß ǅ no\u00a0break\u2003em\u2028line\x85next",
    "日本語のテキスト 🙂🙂 עברית \x00 \x1c nul",
    "it's we'll <|endoftext|> <s> x<|endoftext|>y \r\n\r\nWARC/1.1\r\n",
    "x" * 20_000,
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """
    key row count size offset block shard spans edits found identity first fingerprint component_id version digest
    payload original place ids words vector length band signatures set_id has_names encoded taken
""".split()


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    stop_words = ["the", "of", "and", "a", "is"]
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.25
            else "".join(rng.choices("abcdefghijklmnop", k=5))
        )
        for _ in range(num_words)
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def create_partitioned_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with the rows distributed across three partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from (id, text[, language, source]) rows, with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_partitioned_df(spark, SCHEMAS["documents"], rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra")))


def make_edge_case_rows(first_id: int = 1_000) -> list[tuple]:
    """Return the edge-case texts plus a very long text, a duplicate row, a reused ID and a null ID."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(70_000, 90), generate_text(60, 91)],
            first_id,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(60, 92)),
        (None, generate_text(60, 93)),
    ]


def read_parquet_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table_name}.parquet")).to_pylist()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def compute_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. `edges` are pairs of row indices."""
    components = [{i} for i in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return [
        min(
            (ids[member] for member in component if ids[member] is not None),
            default=None,
        )
        for component in components
    ]
