"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortflow.llm.queries import BYTE_TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces \t and a tab \r\n",
    "\x00nul\x00 and\x0bcontrols\x0c",
    "no break   separator\u0085 　 wide",
    "Émile İstanbul STRASSE straße é",
    "漢字だけの文章です。😀🧪 \U0010ffff",
    "it's they'll <|endoftext|> <s> 12345",
    " " * 40 + "indented" + "-" * 70,
]


def tokenizer_path(name: str = BYTE_TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_model_path() -> str:
    return tokenizer_path(SENTENCEPIECE_MODEL_FILE)


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text from a vocabulary of words built from synthetic syllables."""
    syllables = "an be chi dor el fa gu hen ix jo".split()
    rng = random.Random(seed)
    return " ".join(
        "".join(syllables[int(d)] for d in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", value)][::-1]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


def table(spark: SparkSession, rows: Iterable[tuple], *columns: str) -> DataFrame:
    """Create a three-partition DataFrame with an id column followed by string columns."""
    columns = columns or ("doc_id", "text")
    schema = pa.schema(
        {columns[0]: pa.int64()} | dict.fromkeys(columns[1:], pa.string())
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    ).repartition(3)


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Return (id, text) rows for ``texts`` and the edge cases, plus a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, "a text without an id"),
    ]


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, and one whose name needs quoting."""
    return df.withColumns(dict.fromkeys([*columns, "odd.name"], lit("extra")))
