"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "row variant key span spans size node group kept result words host score weight".split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('wéßW')}{rng.randrange(vocabulary)}" for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, duplicate IDs and rows, periodic text and very long text."""
    passage = random_text(1, 80)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (5, "ONE"),
        (6, f"{random_text(2, 30)} {passage}"),
        (6, f"{passage}\n\n{random_text(3, 30)}"),
        (7, random_text(4, 60)),
        (7, random_text(4, 60)),
        (None, f"{random_text(5, 20)} {passage}"),
        (None, random_text(6, 50)),
        (-8, passage.replace(" ", " \t\r\n", 40)),
        (9, "a" * 700),
        (10, "ab " * 300),
        (11, "ab " * 20),
        (12, "\0" * 450),
        (13, f"{random_text(7, 200_000)} {passage} 😀"),
        (2**40, random_text(8, 100)),
    ]


def make_overlapping_docs(seed: int, count: int) -> list[tuple]:
    """Generate documents by concatenating random text and substrings of a few shared passages."""
    rng = random.Random(seed)
    passages = [random_text(seed + i, 120) for i in range(4)]

    def random_fragment() -> str:
        if rng.random() < 0.4:
            return random_text(rng.getrandbits(32), rng.randrange(40))
        start = rng.choice([0, rng.randrange(500)])
        return rng.choice(passages)[
            start : start + rng.choice([199, 200, 201, 90, 400])
        ]

    return [
        (n, "".join(random_fragment() for _ in range(rng.randrange(5))))
        for n in range(count)
    ]


def documents(spark: SparkSession, rows: list[tuple], extra_ddl: str = "") -> DataFrame:
    ddl = f"doc_id long, text string{extra_ddl and ', '}{extra_ddl}"
    return spark.createDataFrame(rows, ddl).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def sample_rows(
    test_data, table: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    arrow_table: pa.Table = pq.read_table(
        test_data / scale / f"{table}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sorted_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
