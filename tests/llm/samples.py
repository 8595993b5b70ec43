"""Small sample inputs for the corpus tests. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' own columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "key",
    "row",
    "count",
    "counts",
    "kept",
    "score",
    "fingerprint",
    "first",
    "spans",
    "recognized",
    "stratum",
    "n_words",
    "quality",
    "shard",
    "lane",
    "length",
    "offset",
    "ids",
    "_lane",
    "a.b",
)


def generate_prose(seed: int, num_words: int = 60) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = (
        "an ber co del e fin ga hol im ju ka lo mer ne o pra qui ros su ta".split()
    )
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two Words",
    "12345 67.8 !!! \x7f \x7f\x7f \x7f ",
    "no\xa0break\u2003em\u3000wide\x85next\x1cfile\x00nul \u2028 line",
    "ΟΔΟΣ İstanbul STRAßE e\u0301 \U0001f600\U0001f600 漢字かな한글 привет",
    "it's  we'LL \n\n  <|endoftext|>  x<|startoftext|>\r\n\ttab \xa0 \n",
    "same line\nsame line\n \n \nsame line\r\nother\n",
    "x" * 50_000,
    "\n".join(generate_prose(seed) for seed in range(800)),
    generate_prose(1),
    generate_prose(1),
)


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0, unless ``doc_id`` is provided."""
    texts = list(texts)
    table = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(
        pa.table(table | {"lang": ["en"] * len(texts)} | columns)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts, plus a duplicate row and rows with duplicate, null and negative IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (12, generate_prose(1)),
        (3, generate_prose(2)),
        (None, generate_prose(3)),
        (-(2**62), generate_prose(4)),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    ids, texts = zip(*make_edge_case_rows())
    docs_df = documents(
        spark,
        texts,
        doc_id=ids,
        lang=[None if i % 3 == 0 else "en" for i in range(len(ids))],
    )
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS)
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return any(node in plan for node in ("EvalPython", "MapInArrow", "InPandas"))
