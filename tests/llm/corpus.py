"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

SYLLABLES = "ka lo mi ren tu sha vö dil pé on ist gra".split()
# Intermediate and output column names used by the operators.
CONFLICTING_COLUMNS = """key _key _found _record id data copies salt size hash chunk position start spans fingerprint root score
    similarity item_id kept token_ids n_removed_chunks label draw vector code features probability variant bucket salts
    n_words runs collapsed cluster distance dots""".split()


def prose(seed: int, n_words: int, syllables: Iterable[str] = SYLLABLES) -> str:
    """Generate one line of random synthetic words."""
    rng = random.Random(seed)
    syllable_pool = list(syllables)
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_lines(seed: int, n_lines: int) -> str:
    """Generate ``n_lines`` lines of synthetic words, each from a different seed."""
    return "\n".join(prose(seed * 100_003 + i, 8) for i in range(n_lines))


def words_of(text: str | None) -> list[str]:
    """Tokenize ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS`` to test for name collisions."""
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", rows).repartition(3)
    )
