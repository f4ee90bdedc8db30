"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hirelake.llm.examples import RandomTextGenerator
from tests.support import create_df

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Exceeds the chunk size used when passing text to NumPy.
LONG_TEXT = "\n".join(
    RandomTextGenerator(seed).sentences(5, 9) for seed in range(3_000)
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 34 !?",
    "x",
    "😀 مرح 你 İß\x00",
    "twice",
    "twice",
    LONG_TEXT,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    count row shard length code id turn rank place identity fingerprint component label score
    spans host path rule rules verdict n first _key _label a.b
""".split()


def create_documents_df(
    spark: SparkSession, rows: Iterable, columns: str = "doc_id text"
) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, columns, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        lit("kept").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)
