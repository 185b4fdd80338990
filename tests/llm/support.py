"""Test helpers for building small synthetic corpora."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from random import Random

from pyspark.sql import DataFrame

from tests.support import collect_dicts, frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba be do fi ga ho ké lu ma ne ño pi ra so tü ve wa xi yo zu".split()


def words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: Random, lines: int = 4, words_per_line: int = 20) -> str:
    return "\n".join(
        " ".join(words(rng, words_per_line)).capitalize() + "." for _ in range(lines)
    )


def documents(spark, pairs, source=lambda doc_id: "a.example") -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs."""
    rows = (
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx",
            "source": source(doc_id),
            "n_chars": len(text or ""),
        }
        for doc_id, text in pairs
    )
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def find_expensive_operators(df: DataFrame) -> list[str]:
    """Return the exchange and Python UDF operators in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return re.findall("Exchange|ArrowEvalPython|MapInArrow", plan.getvalue())


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = collect_dicts(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}
