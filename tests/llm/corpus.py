"""Synthetic corpus builders and helpers shared by the brute-force reference implementations."""

import random
import unicodedata
from collections.abc import Iterable
from itertools import groupby

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import get_physical_plan
from tickwright.sources.dataset import table_path

# Names of the operators' internal columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = [
    "derived",
    "found",
    "wanted",
    "key",
    "copy",
    "tokens_",
    "node",
    "col",
    "a.b",
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *output_columns], lit("mine"))
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        name in get_physical_plan(df) for name in ("Python", "Pandas", "InArrow")
    )


def collect_dicts(df: DataFrame, *sort_columns: str) -> list[dict]:
    arrow_table = df.toArrow()
    return (
        arrow_table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else arrow_table
    ).to_pylist()


def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(sql: str, documents: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        return connection.sql(sql).to_arrow_table()


def random_words(
    rng: random.Random, length: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [random_words(rng, 1), [], [words[index], *random_words(rng, 1)]]
        )
    return words


def words_of(text: str | None) -> list[str]:
    runs = groupby(text or "", lambda char: unicodedata.category(char)[0] in "LMN")
    return [
        "".join(char.lower()[0] for char in run) for is_word, run in runs if is_word
    ]


def make_shingles(words: list[str], width: int = 5) -> list[tuple[str, ...]]:
    starts = range(max(len(words) - width + 1, bool(words)))
    return [tuple(words[start : start + width]) for start in starts]
