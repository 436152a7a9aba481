"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lintel.llm.corpus import SCHEMAS
from lintel.operators.frames import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "It's  two words   and\n\n  more  \n",
    "😀 naïve 漢字 مرحبا \x00 \x1c\x85 <|endoftext|> İ ſ K",
    "a" * 50_000,
    "1" * 50_000,
    "1 2-" * 15_000,
    "ab.c@" * 10_000,
    "same line here\n" * 3_000,
]
# Column names that the operators use internally, plus two that need quoting.
CLASHING_COLUMNS = (
    "row count score ids start length rank offset sequence_id spans label kept new fingerprint text_hash set_id "
    "component stays piece lane notices License digest payload original vector column a.b c`d"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeinorstlu", k=rng.randint(2, 7))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def write_table(
    spark: SparkSession, data_dir: Path, name: str, rows: Iterable[Sequence]
) -> str:
    create_local_dataframe(spark, rows, SCHEMAS[name]).coalesce(3).write.parquet(
        str(data_dir / f"{name}.parquet")
    )
    return str(data_dir)


def write_documents(
    spark: SparkSession, data_dir: Path, texts: Iterable[str | None]
) -> str:
    return write_table(
        spark,
        data_dir,
        "documents",
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
    )


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_and_unshuffled(df: DataFrame) -> None:
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow", "RDD", "Exchange")
        if operator in plan(df)
    ]
