"""Helpers for building small test corpora. All texts and addresses are synthetic."""

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import sample_data_dir

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
# Column names used by the operators, added to inputs to test for name collisions.
CLASHING_COLUMN_NAMES = """anchor blob bucket component_id copies copy count declared digest end host kept key
    label language lines n_words payload rank root score size spans start target value variant
    weight words""".split()

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh sh ly".split(),
    "de": "sch ch ung keit ge be ver zu ü ä ß ei au pf tz".split(),
    "fr": "eau oi ou é è ê que ment eux ier aux ç vi pa le".split(),
}


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = generate_text(rng, 1)
        words[index : index + 1] = rng.choice(
            ([new_word], [new_word, words[index]], [])
        )
    return " ".join(words)


def arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted trailing columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame with the named schema, plus extra columns to test for name collisions."""
    df = spark.createDataFrame(arrow_table(name, rows))
    return df.withColumns({column: lit("clash") for column in CLASHING_COLUMN_NAMES})


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Build a documents DataFrame from a mapping of IDs to texts."""
    return table(spark, "documents", list(texts.items()))


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all tables to ``data_dir`` as Parquet, using empty tables for those not provided."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_sample_column(scale: str, name: str, column: str) -> dict:
    """Read a sample table column into a dictionary keyed by the table's first column."""
    sample_table = pq.read_table(f"{sample_data_dir(scale)}/{name}.parquet")
    return dict(zip(sample_table[0].to_pylist(), sample_table[column].to_pylist()))


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect all rows as dictionaries, optionally sorted by ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()
