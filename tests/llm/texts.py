"""Synthetic text generators and edge-case data for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.llm.corpus import SCHEMAS
from tests.support import frame

SYLLABLES = {
    "en": "th an er in ou ing wh ed sh ea ly".split(),
    "de": "sch ei en ung ü ch ver ge tz keit ä".split(),
    "fr": "eau é que ou è ai ment on ç elle oi".split(),
    "es": "ción os ñ ue as ado rr ja í ll ez".split(),
    "ru": "ст но ов ра ко ени пр ый ть ж я".split(),
    "el": "το κα ου με πο ης αι στ ει λ ν".split(),
    "zh": list("的一是不了人我在有他这"),
    "fi": "aa kk inen ssa yy ää lla ta ko uu vi".split(),
}
BLANK_TEXTS = (None, "", " \t\r\n")

# Output and intermediate column names that could collide with input columns.
_CONFLICTING_COLUMN_NAMES = (
    "score lang_pred ambiguous count turn label row size shard slot position offset digest block "
    "n_shingles component_id seed item words norm id rank tile metadata order message place _salt"
).split()


def prose(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def perturb_text(text: str, interval: int, suffix: str = "x") -> str:
    """Append `suffix` to every nth word of the text, where n is `interval`."""
    words = text.split()
    words[interval - 1 :: interval] = [
        f"{word}{suffix}" for word in words[interval - 1 :: interval]
    ]
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_cols = (
        name for name in _CONFLICTING_COLUMN_NAMES if name not in df.columns
    )
    return df.withColumns(dict.fromkeys(missing_cols, F.lit("taken")))


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with zero-based IDs and columns to test name collisions."""
    return with_conflicting_columns(
        frame(spark, list(enumerate(texts)), "doc_id long, text string")
    )


def run_corpus_sql(corpus_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()
