"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from safralake.llm.tokenizing import DEFAULT_TOKENIZER
from tests.support import create_df

# Column names that the operators use internally, to test for name collisions.
CONFLICTING_COLUMNS = (
    "key row salt _salt text_hash others positions position node group count score quality kept "
    "n_words words length item ids lot start stretch sha1 payload page original odd.name odd`name"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int) -> str:
    """Generate multiline text of synthetic words, determined by ``seed``."""
    rng, parts = random.Random(seed), []
    for _ in range(n_words):
        syllables = rng.choices("ta ri mo len su ka vé or pi dun el sha".split(), k=3)
        word = (
            rng.choice(["the", "of", "a"]) if rng.random() < 0.3 else "".join(syllables)
        )
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 2, 1])[0])
    return "".join(parts).rstrip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, prose(1, 60)),
    (2, None),
    (3, ""),
    (4, " \t\n\x0b\x0c\r "),
    (5, "one"),
    (6, prose(1, 60)),
    (7, prose(7, 40)),
    (7, prose(7, 40)),
    (8, prose(8, 50)),
    (8, prose(1, 30)),
    (None, prose(1, 60)),
    (None, prose(9, 25)),
    (None, None),
    (-3, "Ünï 日本語\u00a0 \u3000x 🙂 it'll <|endoftext|>  b\x00c\n\n\nend "),
    (2**62, prose(10, 30_000)),
    (11, "again " * 3000),
    (12, "x" * 20_000),
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding lang, source and conflicting columns."""
    docs_df = create_df(spark, "doc_id long, text string", rows).repartition(partitions)
    return add_conflicting_columns(
        docs_df.withColumns({"lang": lit("en"), "source": lit("web")})
    )


def make_corpus_source(source_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{source_dir}/{name}.parquet")
    return str(source_dir)


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching ``tests.support.collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


REFERENCE_TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
)


def library_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids
