"""Helpers for building test corpora. All text in these tests is synthetic."""

import hashlib
import random
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [
    "".join(parts)
    for parts in product(
        ["ka", "lo", "mi", "nu", "ré", "sto", "ph", "wen", "ty"], repeat=4
    )
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "document text_hash key _group words line host kept unwanted spans removed_lines rest fingerprint ids "
    "boundaries digest form start mentions found"
)


def make_random_words(n_words: int, seed: object) -> list[str]:
    return random.Random(str(seed)).choices(VOCABULARY, k=n_words)


def text_of(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids."""
    duplicate_row = (first_id + 3, text_of(make_random_words(70, "repeated")))
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n\x0b\x0c\r "),
        duplicate_row,
        duplicate_row,
        (first_id + 3, text_of(make_random_words(70, "same id"))),
        (None, text_of(make_random_words(70, "no id"))),
        (None, None),
        (-first_id, "İ K ẞ \x00 \x1c a\u00a0b 😀 \u2028 e\u0301"),
        (
            first_id + 4,
            "\n".join(text_of(make_random_words(300, n)) for n in range(-100, 0)),
        ),
    ]


def documents(spark, rows):
    """Build a multi-partition documents DataFrame with extra columns that collide with internal column names."""
    extra_columns = {name: F.lit(name) for name in COLLIDING_COLUMN_NAMES.split()}
    return (
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3).withColumns(extra_columns)
    )


def write_corpus(folder, rows=(), benchmark=(), pages=(), embeddings=()) -> str:
    """Write the tuples as Parquet tables in ``folder``, filling omitted columns with nulls."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            rows,
        ),
        "benchmark": ({"item_id": long_type, "text": string_type}, benchmark),
        "pages": (
            {"page_id": long_type, "url": string_type, "html": string_type},
            pages,
        ),
        "embeddings": (
            {
                "vec_id": long_type,
                "embedding": pa.list_(pa.float32()),
                "label": pa.int32(),
            },
            embeddings,
        ),
    }
    for name, (columns, table_rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in table_rows], pa.schema(columns)
        )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def read_sample_rows(sample_dir: str) -> list[tuple]:
    """Read the sample documents as ``(doc_id, text)`` tuples."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def groups_of(items: Iterable, is_linked) -> dict:
    """Map each item to its connected component using brute-force pairwise comparison."""
    components: list[set] = []
    for item in set(items):
        adjacent = [
            component
            for component in components
            if any(is_linked(item, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{item}.union(*adjacent)]
    return {item: component for component in components for item in component}
