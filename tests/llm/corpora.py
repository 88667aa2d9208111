"""Builders for small test corpora. All words and texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabcarbon.sources.literals import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "bucket copies copy count group_salt group_source ids kept label listed_id lot plan range row"
    " rejected row_number salt score shift size words a.b"
).split()


def table(spark: SparkSession, rows: Iterable[Sequence], columns: str) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(columns))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with ids starting at 0 and a single language and source."""
    return table(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def generate_random_text(num_words: int, seed: int, vocabulary: int = 5_000) -> str:
    """Generate a text of ``num_words`` random words, each 2 to 8 letters long."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join("bcdfghjklm"[int(digit)] for digit in str(n)) + "a" * (n % 4 + 1)
        for n in word_ids
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokens_of(text: str | None) -> list[str]:
    return split_words((text or "").translate(ASCII_LOWERCASE_TABLE))


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, blank texts, a very long text and a duplicate."""
    return [
        (1000, None, "en", "web"),
        (1001, "", None, "web"),
        (1002, " \t\n\x0b\x0c\r", "en", None),
        (1003, generate_random_text(60_000, 1003), None, None),
        (1004, generate_random_text(40, 1004), "en", "web"),
        (1004, generate_random_text(40, 1004), "en", "web"),
        (None, generate_random_text(30, 1005), "en", "web"),
        (-(2**40), "ÄÖ Straße İ 😀 \x00 漢字", "de", "ü"),
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
