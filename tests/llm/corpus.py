"""Small synthetic test corpora, including deliberate edge cases."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba ce di fo gu ha ké li mo nu ña pe ri so tu vä wo ze".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = """
    row row_key original lines positions position line label pivot tile key place size range serial piece
    width rank count score words gram paragraph copies start length ids digest payload file offset others
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words ",
    "no break  and wide　 spaces \u0085 stay\x1c\x1f\x00 inside",
    "é ́accents İstanbul ΟΔΟΣ, Straße ＦＵＬＬ 漢字 👩‍👩‍👧 it's we'll 1,234.5",
    "a marker <|endoftext|> inside,<|startoftext|>.\nand.\n\n  after.\n's",
    "same line\nsame line\r\nsame line\n\n\n \n \nsame line",
    "x" * 5_000,
]


def prose(n_words: int, seed: int) -> str:
    """Generate synthetic sentences. Texts from different seeds have no passages in common."""
    rng = random.Random(f"prose {seed}")
    endings = [" "] * 12 + [", ", ". ", ".\n"]
    text = "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(endings)
        for _ in range(n_words)
    )
    return text.strip()


def replace_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace up to ``n_replacements`` randomly chosen words with unique placeholders."""
    words = text.split()
    for position in random.Random(seed).sample(
        range(len(words)), min(n_replacements, len(words))
    ):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a text exceeding a task's chunk size, duplicates, and null and extreme IDs."""
    duplicate_text = prose(60, -2)
    return [
        *enumerate(EDGE_CASE_TEXTS, 9_000),
        (9_100, prose(400_000, -1)),
        (9_101, duplicate_text),
        (9_101, duplicate_text),
        (9_102, prose(70, -3)),
        (9_102, prose(80, -4)),
        (None, prose(90, -5)),
        (None, None),
        (-(2**63), prose(30, -6)),
        (2**63 - 1, prose(30, -7)),
    ]


def make_df(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """Build a three-partition DataFrame from ``rows`` and add every column in ``CLASHING_COLUMNS``."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})
    )


def make_docs_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))
