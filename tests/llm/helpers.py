"""Small synthetic test corpora and reference implementations of logic shared by several operators."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from docloom.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

# Names of the operators' internal columns, plus some names that require escaping.
COLLIDING_COLUMNS = """
    _key0 _found0 _slice _leads _quota0 _fate0 _spans0 _guess0 key draw size record document doc twin start ids queue
    fingerprint count hash id vector digest lines part node a.b `q`
""".split()

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple]:
    """Build document rows covering nulls in every column, empty, blank and very long texts, ties and duplicates."""
    rng = random.Random(1)
    shared_text = make_random_text(rng, 60)
    duplicate_text = make_random_text(rng, 30)
    return [
        (1, shared_text, "en", "web"),
        (2, shared_text, "en", "books"),
        (3, None, "en", "web"),
        (4, "", None, "web"),
        (5, " \t\r\n\v\f", "de", None),
        (6, make_random_text(rng, 60_000), "en", "books"),
        (7, duplicate_text, "de", "news"),
        (7, duplicate_text, "de", "news"),
        (7, make_random_text(rng, 25), "de", "news"),
        (-(2**63), "Ünï\xa0cödé 🚜 \x00 \x1c İ ΟΔΟΣ é it's <|endoftext|>", "de", "é"),
        (None, shared_text + " tail", "en", "web"),
        (None, None, None, None),
    ]


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA)


def make_documents(spark, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def add_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``extra_columns``, each with its own name as a literal value."""
    return df.withColumns(
        {name: lit(name) for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def read_sample_table(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
