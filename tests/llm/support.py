"""Small test corpora and pure-Python reference implementations. All texts here are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df, get_sample_data_dir

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXT_SCHEMA = "doc_id bigint, text string"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstu") -> str:
    """Generate text in a synthetic language whose syllables depend only on `alphabet`."""
    syllable_rng = random.Random(alphabet)
    word_rng = random.Random(seed)
    syllables = ["".join(syllable_rng.choices(alphabet, k=3)) for _ in range(30)]
    return " ".join(
        "".join(word_rng.choices(syllables, k=word_rng.randint(1, 3)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def texts(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, rows, TEXT_SCHEMA).repartition(3)


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    table = pq.read_table(
        f"{get_sample_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*[column.to_pylist() for column in table.columns]))


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(text)
    num_shingles = max(len(words) - width + 1, 1 if words else 0)
    return frozenset(
        tuple(words[start : start + width]) for start in range(num_shingles)
    )


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
