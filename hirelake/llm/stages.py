"""Pipeline stages that transform raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output (``doc_id``, ``text``, ``lang``,
``n_chars`` and any extra columns), and the table folder. All stages but the last preserve their
input columns, whatever their names. Empty input produces empty output, and text length is unlimited.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from hirelake.llm.language import LanguageModel
from hirelake.llm.packing import pack_documents
from hirelake.llm.pieces import PieceModel
from hirelake.llm.pii import standard_tagger
from hirelake.llm.quality import QualityModel
from hirelake.llm.simhash import drop_near_duplicates
from hirelake.sources.tables import TableFolder

MIN_LANGUAGE_SCORE = 0.6
MIN_QUALITY_SCORE = 0.5


def filter_by_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written mainly in one of the languages found in the ``lang`` column.

    Texts are dropped if they are null, contain no letters, mix languages evenly, or use a script
    that none of the languages uses. Documents with a null ``lang`` are excluded from training but
    still scored. If ``lang`` is always null, every text containing a letter is kept. Duplicate rows
    are kept or dropped together.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def filter_by_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train on the ``labels`` table and keep documents scoring at least ``MIN_QUALITY_SCORE``.

    Null text is scored as an empty string. If no documents are labelled, all are kept. Duplicate
    rows are kept or dropped together.
    """
    model = QualityModel.fit(docs, TableFolder(spark, folder).read("labels"))
    return docs.filter(model.score("text") >= MIN_QUALITY_SCORE)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Uses SimHash over 3-word shingles with a maximum Hamming distance of 2. Null and blank texts
    form a single group, and identical rows are also deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_pii(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``.

    No rows are dropped. Null text stays null and has a null length.
    """
    redacted = docs.withColumn("text", standard_tagger(spark).redact("text"))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack each document's tokens, followed by an end-of-text token, using ``pack_documents``.

    Null or empty text has only the end-of-text token. Duplicate rows are packed separately.
    """
    return pack_documents(docs, "doc_id", PieceModel().count("text") + 1)
