"""Helpers for building small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.common.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  padded\twith \n\n space  ",
    "no\u00a0break\u2003spaces\u0085are\x1cpart\u2028of\u3000words",
    "ΟΔΟΣ İstanbul ǅ ß e\u0301 \u212b 한글 \u1112\u1161\u11ab 漢字かな 😀👩\u200d👩\u200d👧 \x00 \ufeff",
    "1234 5678 !!! ###",
]
# Names of the operators' temporary columns, with spelling variants.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "_key",
    "_KEY_",
    "_found",
    "_fields",
    "_rank",
    "count",
    "start",
    "block",
    "before",
    "a.b",
    "c0",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_words(rng: Random, num_words: int, vocabulary: int = 10**6) -> list[str]:
    """Generate random words containing only letters."""
    return [
        str(rng.randrange(vocabulary)).translate(
            str.maketrans("0123456789", "ghiklmnopu")
        )
        for _ in range(num_words)
    ]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, list(rows), "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_and_check_conflicting_columns(df: DataFrame) -> list[dict]:
    """Collect rows and assert that the columns added by ``with_conflicting_columns`` are unchanged."""
    rows = collect_records(df)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def read_sample_records(data_dir: Path, table: str = "documents") -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()
