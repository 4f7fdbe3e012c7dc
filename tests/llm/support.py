"""Small test corpora and helpers. All text is synthetic."""

import re
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "hash",
        "slot",
        "bytes",
        "size",
        "words",
        "lines",
        "score",
        "label",
        "draw",
        "fold",
        "spans",
    ),
    *(
        "cut",
        "cuts",
        "copy",
        "shard",
        "shards",
        "fingerprint",
        "id_rank",
        "text_hash",
        "host",
        "_join_id",
        "a.b",
    ),
)
SYLLABLES = [
    onset + ending
    for onset in "bdfgklmnprst"
    for ending in ("a", "e", "i", "o", "u", "é", "ar", "en")
]


def generate_text(seed: object, num_words: int, words_per_line: int = 40) -> str:
    """Generate sentences of synthetic words mixed with about 30% stop words."""
    rng, parts = Random(str(seed)), []
    for position in range(1, num_words + 1):
        is_stop_word = rng.random() < 0.3
        word = (
            rng.choice(["the", "of", "and", "in"])
            if is_stop_word
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        word = word.capitalize() if position % 10 == 1 else word
        parts.append(
            word
            + "." * (position % 10 == 0)
            + ("\n" if position % words_per_line == 0 else " ")
        )
    return "".join(parts).rstrip()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 90), "news"),
    (1, generate_text(1, 90), "news"),
    (2, generate_text(2, 70), "news"),
    (2, generate_text("another 2", 60), "web"),
    (3, generate_text(1, 90), "web"),
    (4, None, "web"),
    (5, "", None),
    (6, " \t\r\n\x0b\x0c ", "web"),
    (7, "Größe 🙂  a b   c\x00d 中文 <|endoftext|> it 's\r\n\n  END  ", "Ärger"),
    (8, generate_text(8, 60_000), None),
    (9, "x" * 20_000, "web"),
    (None, generate_text(10, 55), "web"),
    (None, None, None),
    (-(2**62), "one", "🙂"),
]


def documents(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of id, text and an optional source."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENTS.names, row)) for row in records], DOCUMENTS
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
