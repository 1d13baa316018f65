"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Syllables for four synthetic languages.
SYLLABLES = {
    "aa": "th an er in on re ed st ly ing".split(),
    "bb": "sch ung ei ü pf keit zu ö ach ge".split(),
    "cc": "ción ña que ll ado ez í bo ja mi".split(),
    "dd": "ка ли мо жу ща ры ве до ны ск".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row size score words node group digest rank matches shingles payload host".split()


def words(count: int, seed: int, lang: str = "aa") -> list[str]:
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def generate_text(word_count: int, seed: int, lang: str = "aa") -> str:
    return " ".join(words(word_count, seed, lang))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        dict(zip(DOCUMENTS.names, row), n_chars=len(row[1] or "") or None)
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS)).coalesce(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def assert_equals_sql(actual_df: DataFrame, folder: str, table: str, sql: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        assert_same_rows(actual_df.toArrow(), pa.table(connection.sql(sql)))
