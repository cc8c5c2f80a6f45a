"""Small synthetic corpora and reference implementations shared across tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "a\x00b   Ünï çode 😀 İ ΑΣ",
    "x" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count key row salt start end first last label leader band tile anchor copies spans kept owner "
    "rule findings position seed labels fold rejected ids length offset digest original n item_id "
    "version bucket rank"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    to_letters = str.maketrans(string.digits, "gnirstolup")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(to_letters) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "other") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def shingles_of(text: str | None) -> set[tuple[str, ...]]:
    words = tokenize(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows and add all ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table).repartition(partitions).withColumns(extra_columns)
    )


def make_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Return rows for ``texts`` and ``EDGE_CASE_TEXTS``, plus two copies of the first row.

    One copy is an exact duplicate and the other has a null ID.
    """
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, rows[0][1])]


def drop_null_ids(rows: Iterable[tuple]) -> list[tuple]:
    return [row for row in rows if row[0] is not None]


def read_dataset_rows(
    data_dir: str, name: str = "documents", *columns: str
) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return list(zip(*table.to_pydict().values()))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()))
