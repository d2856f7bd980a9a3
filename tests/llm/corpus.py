"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
SYLLABLES = {
    "aa": "ka ta na ma sa ra ki ni shi ko to no ku tsu mu".split(),
    "bb": "ber gen lich sch ung ver ein acht ür öl heit zu pf".split(),
    "cc": "ва ло ми ре ту жи ны ще ка до пя".split(),
}
# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "_work0 _WORK1 _key0 _found0 row node size draw digest block part language odd.name".split()


def generate_text(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholder words."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        document(9001, None),
        document(9002, ""),
        document(9003, " \t\n\x0b\x0c\r"),
        document(9004, "12 34 -- !!"),
        document(9005, generate_text(9005, 200_000)),
        document(9006, generate_text(9006), lang=None, source=None),
        document(None, generate_text(9007)),
        document(None, None, None, None),
        *[document(9008, generate_text(9008))] * 2,
        document(9009, generate_text(9009)),
        document(9009, generate_text(9010)),
        document(9011, "😀 İ\x00 ß"),
    ]


def make_arrow_table(table_or_schema: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(table_or_schema, table_or_schema))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, table_or_schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from ``rows``, given a corpus table name or a DDL schema string."""
    return spark.createDataFrame(make_arrow_table(table_or_schema, rows)).coalesce(2)


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def add_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*COLLIDING_COLUMN_NAMES, *extra_columns)}
    )


def colliding_columns_preserved(rows: Iterable, *extra_columns: str) -> bool:
    return all(
        row[name] == "mine"
        for row in rows
        for name in (*COLLIDING_COLUMN_NAMES, *extra_columns)
    )


def count_documents(rows: Iterable[Sequence]) -> Counter:
    return Counter(tuple(row[:5]) for row in rows)
