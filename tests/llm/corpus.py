"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.tables import get_table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba co di fu ga he ji ko lu ma ne pi qua ro su ta ve wi yo zé".split()
# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    "id digest node root block weight count size ticket share target value words secrets label "
    "_fields _verdict _repeats _shortened _quota _target"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from synthetic words and English stop words. Seeds share no passages."""
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.15:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces  ",
    "it's 12345 they'll\n\n\nend ",
    "\x00nul\x1c\x85\xa0 \ufeff",
    "日本語のテキスト 😀👩\u200d👩\u200d👧 é ﬁ ß İ",
    "<|endoftext|> <s> </s> <unk> ▁ a▁ ▁b",
    "a" * 20_000,
    "la " * 5_000,
    generate_text(-1, 40_000),
]


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return documents_from_rows(spark, list(enumerate(texts)))


def documents_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, *(source or ["web"]), None)
        for doc_id, text, *source in rows
    ]
    return table(spark, full_rows, DOCUMENTS_SCHEMA)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame that can be read without starting a Python worker."""
    return spark.createDataFrame(spark.createDataFrame(rows, schema).toArrow())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, one that needs quoting, and a map column."""
    extra_cols = {
        name: F.lit("mine") for name in _INTERNAL_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns(
        extra_cols | {"a.b c": F.lit("mine"), "tags": F.expr("map(1, 2)")}
    )


def assert_preserves_conflicting_columns(
    result: DataFrame, replaced: tuple[str, ...] = ()
) -> None:
    """Assert that columns from ``with_conflicting_columns`` are unchanged, except ``replaced``."""
    assert len(set(result.columns)) == len(result.columns)
    row = result.first()
    assert {
        row[name] for name in [*_INTERNAL_COLUMN_NAMES, "a.b c"] if name not in replaced
    } == {"mine"}
    assert row["tags"] == {1: 2}


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect rows as dictionaries keyed by ``id_col``, asserting that the IDs are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def read_column_by_id(tables_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a Parquet table into a dictionary keyed by the table's first column."""
    arrow_table = pq.read_table(get_table_path(tables_dir, table_name))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def write_dataframes(folder, **tables: DataFrame | pa.Table) -> str:
    """Write each DataFrame or Arrow table as a named Parquet table in ``folder``."""
    for table_name, data in tables.items():
        arrow_table = data if isinstance(data, pa.Table) else data.toArrow()
        pq.write_table(arrow_table, get_table_path(str(folder), table_name))
    return str(folder)
