"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.literals import create_local_df
from barlake.schemas import LONG, STRING, record
from tests.support import sample_data_dir

DOCUMENT_SCHEMA = record(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
ITEM_SCHEMA = record(item_id=LONG, text=STRING)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\r\n ",
    "x",
    "It's  two  spaces,\n\nand THEY'RE here... \n Next:42;done!?",
    "a   b  c\u0085 d 　e \x1c f\x00g",
    "naïve café. ΟΔΟΣ, İstanbul ſ K 中文，字符。 ひらがな 👩‍👩‍👧 \U0001e4d0\U0001e4d1. ²½",
    "end\n\n<|endoftext|> <|startoftext|>a<|endoftext|>.<|endof text|>",
    "ends with a blank ",
    ".starts with a mark",
]

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def blank_separated_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def random_text(seed: int, n_words: int, letters: str = "ghiklmnoprstu") -> str:
    """Generate random words. Different seeds are unlikely to produce the same word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def documents(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` records."""

    def make_row(doc_id, text, lang=None, source=None) -> tuple:
        return doc_id, text, lang, source, None if text is None else len(text)

    return create_local_df(
        spark, [make_row(*values) for values in records], DOCUMENT_SCHEMA
    ).coalesce(2)


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def benchmark(spark: SparkSession, items: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, items, ITEM_SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with an operator's own, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys([*names, "odd.name"], F.lit("mine")))


def read_sample_table(name: str, scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(f"{sample_data_dir(scale)}/{name}.parquet")


def run_sql(sql: str, **tables: DataFrame | pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(
                name, table.toArrow() if isinstance(table, DataFrame) else table
            )
        return pa.table(connection.sql(sql))
