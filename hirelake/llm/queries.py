"""Queries that run each corpus operator over a full table in a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    sha2,
    size,
    transform,
)

from hirelake.llm.hamming_search import nearest_codes, sign_code
from hirelake.llm.html import standard_extractor
from hirelake.llm.language import LanguageModel
from hirelake.llm.pieces import PieceModel
from hirelake.llm.pii import standard_tagger
from hirelake.llm.quality import QualityModel
from hirelake.llm.simhash import near_duplicate_groups
from hirelake.llm.stages import pack_sequences
from hirelake.llm.url_filter import classify_pages
from hirelake.sources.tables import TableFolder

URL_RULES = """
    VALUES ('net', '/', 'block'),
           ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow') AS rules(host, path, verdict)
"""

# Keywords that seed the host blocklist: gambling, adult, drug and spam sites.
BLOCKED_WORDS = (
    "adult bets betting casino escort pills poker porn spam viagra warez xxx".split()
)

NUM_NEIGHBOURS = 10
QUERY_SAMPLE_INTERVAL = 100

# Brute-force DuckDB reference query for ``hamming_neighbours`` on 64-dimensional vectors.
NEAREST_SIGN_CODES_SQL = f"""
WITH codes AS (
    SELECT vec_id, list_transform(embedding, lambda value: coalesce(value > 0, false)::INT) AS bits
    FROM embeddings WHERE len(embedding) > 0
)
SELECT asking.vec_id AS query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY differing, other.vec_id))::INT AS rank,
       other.vec_id AS neighbor_id, differing AS distance
FROM codes AS asking, codes AS other,
     LATERAL (SELECT round(list_distance(asking.bits, other.bits) ** 2)::INT AS differing)
WHERE asking.vec_id % {QUERY_SAMPLE_INTERVAL} = 0
QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the round trip is lossless."""
    encoded = PieceModel().encode("text").alias("encoded")
    return (
        _read_table(spark, folder, "documents")
        .select("doc_id", encoded)
        .selectExpr(
            "doc_id",
            "size(encoded.ids) AS n_pieces",
            "encoded.ids AS piece_ids",
            "encoded.lossless AS round_trip",
        )
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document's tokens to positions in variable-length training sequences."""
    return pack_sequences(spark, _read_table(spark, folder, "documents"), folder)


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page, removing boilerplate."""
    text = standard_extractor(spark).main_text("html").alias("text")
    extracted_df = _read_table(spark, folder, "pages").select("page_id", "url", text)
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's links."""
    pages_df = TableFolder(spark, folder).read("pages")
    return classify_pages(pages_df, spark.sql(URL_RULES), BLOCKED_WORDS)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII pattern match counts by kind, match digest and detected spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    spans = standard_tagger(spark).spans("text").alias("spans")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return (
        _read_table(spark, folder, "documents")
        .select("doc_id", spans)
        .select(
            "doc_id",
            *(
                count_matches(kind).alias(f"n_{kind}")
                for kind in ("email", "ip", "card", "phone")
            ),
            sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
            serialize_spans(col("spans")).alias("spans"),
        )
    )


def hamming_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by sign-bit Hamming distance."""
    embeddings_df = TableFolder(spark, folder).read("embeddings")
    queries_df = embeddings_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return nearest_codes(
        embeddings_df, queries_df, NUM_NEIGHBOURS, "vec_id", sign_code("embedding")
    )


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages, holding out a fifth of the documents for evaluation."""
    docs_df = _read_table(spark, folder, "documents")
    is_held_out = _fold_id(5) == 0
    prediction = (
        LanguageModel.fit(docs_df.filter(~is_held_out)).identify("text").alias("found")
    )
    return docs_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction
    ).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.mixture"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a third of the documents for evaluation."""
    tables = TableFolder(spark, folder)
    is_held_out = _fold_id(3) == 1
    docs_df = _read_table(spark, folder, "documents")
    score = QualityModel.fit(docs_df, tables.read("labels").filter(~is_held_out)).score(
        "text"
    )
    scored_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_table(spark, folder, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return TableFolder(spark, folder).read(name, spread=True)


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
