"""Sample texts and DataFrames for tests. All content, including the insults, is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with be as by".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
}
INSULTS = ("dimwit", "nitwit", "buffoon", "blockhead")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "  Two\tWORDS \n",
    "\n\nsame\nsame\n \n \nsame \r\nsame",
    "Ünï cödé İß ǅ ▁mark ▁ \U0001f9ea\U0010ffff \x00 \x1c   中文，没有空格。再见",
    "a b c d e a b c d e a b c d e f",
    "#*$%&|<> " * 30,
    "x" * 3_000,
]

_SYLLABLES = "ba ke li mo nu ra se ti vo zu gan fel dor pin".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_rare_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def sentence(
    rng: random.Random, language: str = "en", insult: str | None = None
) -> str:
    common_words = COMMON_WORDS[language]
    weights = [1 / rank for rank in range(1, len(common_words) + 1)]
    words = [
        (
            rng.choices(common_words, weights)[0]
            if rng.random() < 0.4
            else make_rare_word(rng)
        )
        for _ in range(rng.randint(6, 14))
    ]
    if insult:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words).capitalize() + "."


def make_prose(
    rng: random.Random, sentences: int = 12, language: str = "en", insults: int = 0
) -> str:
    parts = [sentence(rng, language) for _ in range(sentences)]
    for index in rng.sample(range(sentences), insults):
        parts[index] = sentence(rng, language, rng.choice(INSULTS))
    return " ".join(parts)


def make_long_text() -> str:
    """Generate a text longer than a task processes in a single chunk."""
    return make_prose(random.Random(0), sentences=18_000)


def make_documents_df(
    spark: SparkSession, texts: Sequence[str | None], **columns: Iterable
) -> DataFrame:
    """Build a DataFrame of texts and any extra columns. ``doc_id`` defaults to 0, 1, 2, ..."""
    dtypes = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    values = {"doc_id": range(len(texts)), "text": texts, **columns}
    arrays = {
        name: pa.array(v, dtypes.get(name, pa.int32())) for name, v in values.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect rows in ``doc_id`` order, as scalars for one column or tuples for several."""
    table = (
        df.select("doc_id", struct(*columns).alias("shown")).toArrow().sort_by("doc_id")
    )
    rows = [tuple(row.values()) for row in table["shown"].to_pylist()]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def assert_adds_columns(
    spark: SparkSession, operator: Callable[[DataFrame], DataFrame]
) -> None:
    """Assert the operator handles empty input, overwrites its output columns and keeps the rest."""
    input_df = make_documents_df(
        spark, ["Some words. Released under the MIT License.", None]
    )
    expected = operator(input_df)
    added_columns = [name for name in expected.columns if name not in input_df.columns]
    empty_result = operator(input_df.filter("doc_id < 0"))
    assert (empty_result.dtypes, empty_result.collect()) == (expected.dtypes, [])

    extra_columns = ["odd.na`me", "input0", "col", "twice", "twice"]
    actual = operator(
        input_df.select(
            "*", *(lit("mine").alias(n) for n in (*extra_columns, *added_columns))
        )
    )
    assert actual.columns == [*input_df.columns, *extra_columns, *added_columns]
    num_input_columns = len(input_df.columns)
    assert sorted(map(tuple, actual.collect())) == sorted(
        (
            *row[:num_input_columns],
            *["mine"] * len(extra_columns),
            *row[num_input_columns:],
        )
        for row in expected.collect()
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
