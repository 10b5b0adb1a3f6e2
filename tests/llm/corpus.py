"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelcast.sources.tables import create_small_dataframe

# Column names that the operators use themselves, plus one that needs quoting.
CLASHING_NAMES = """
    row_key document original value name position last bucket facts identity kept keep_id group_size fingerprint
    root size origin band target repeats repetition chunk digest start length content hits score matches n_words
    n_hit outcome lang_pred address token page host path rule verdict before after gaps count _salt _serial
    held_out toxic is_secret dotted.name
""".split()


def random_text(rng: random.Random, num_words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null and duplicate IDs; null, blank, non-ASCII and very long texts; and duplicate rows."""
    rng = random.Random(0)
    long_text = random_text(rng, 40_000)
    duplicate_text = random_text(rng, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (None, None),
        (None, duplicate_text),
        (None, random_text(rng, 30)),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9004, random_text(rng, 30)),
        (-(2**63), "Ünï çödé 🎬\u00a0日本語\x00 " * 12),
        (9005, long_text),
        (9006, long_text + " more"),
        (9007, "x" * 50_000),
    ]


def make_documents(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose name collisions."""
    df = create_small_dataframe(spark, rows, schema).repartition(3)
    return df.withColumns(
        {name: lit(f"my {name}") for name in CLASHING_NAMES if name not in df.columns}
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
