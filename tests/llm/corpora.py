"""Small synthetic corpora for tests."""

import random
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.tables import literal_table

# Covers null, duplicate and negative IDs; null, empty and blank texts; and a duplicate row.
EDGE_CASE_ROWS = [
    (None, None),
    (None, "a b c d e f g h"),
    (900, None),
    (901, ""),
    (902, " \t\r\n "),
    (903, "a b c d e f g h"),
    (903, "a b c d e f g h"),
    (903, "Ünï 語 🙂 x\x00y  z\x0bA B"),
    (-904, "q"),
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return literal_table(spark, rows, "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, with the name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited_words))
        edited_words[index : index + rng.randrange(2)] = generate_words(rng, 1)
    return edited_words


def generate_overlapping_documents(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate documents that mix random words with shared passages.

    One passage appears in about half of the documents, and one text is duplicated 30 times.
    """
    rng = random.Random(seed)
    common_passage, *passages = (
        generate_words(rng, rng.randrange(8, 30)) for _ in range(12)
    )
    rows = []
    for doc_id in rng.sample(range(800), count):
        words = generate_words(rng, rng.randrange(12))
        words += common_passage * (doc_id % 2) + generate_words(rng, rng.randrange(4))
        words += apply_random_edits(rng, rng.choice(passages), rng.randrange(3))
        rows.append((doc_id, rng.choice([" ", " ", "\n", " \t"]).join(words)))
    return rows + [(index % 20 * 50, rows[0][1]) for index in range(30)]


def with_duplicate_rows(rows: list[tuple[int, str]]) -> list[tuple]:
    """Append hundreds of duplicate rows covering an existing ID, null IDs and null text."""
    return (
        rows
        + [rows[1], (None, rows[2][1]), (None, "only in a heap " * 2), (7, None)] * 200
    )


def sort_rows(rows) -> list:
    return sorted(map(tuple, rows), key=repr)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def uses_python_workers(df: DataFrame) -> bool:
    plan = get_query_plan(df)
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
