"""Synthetic test documents and reference implementations of the logic shared by the operators."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gavelcast.session import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "id",
    "size",
    "count",
    "group",
    "start",
    "end",
    "cuts",
    "words",
    "copies",
    "shard",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words, distinct for each seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 7)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_words(text: str, positions: Iterable[int], edit_id: object) -> str:
    """Replace the words at the given positions with new words tagged with ``edit_id``."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{edit_id}at{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, the ``extra_schema`` columns and all conflicting columns."""
    return with_conflicting_columns(
        create_local_df(
            spark,
            rows,
            ", ".join(filter(None, ["doc_id long, text string", extra_schema])),
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int) -> frozenset:
    words = [word.encode().lower() for word in words_of(text)]
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def find_component_roots(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node id in each node's connected component."""
    roots = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def run_documents_sql(sql: str, documents: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        conn.register("documents", documents)
        return conn.sql(sql).to_arrow_table()
