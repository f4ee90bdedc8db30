"""Tests for language identification on held-out documents and proportions in known mixtures."""

from zlib import crc32

import pytest

from hirelake.llm.language import LanguageModel
from hirelake.llm.queries import language_mixture
from hirelake.llm.stages import filter_by_language
from tests.llm.support import create_documents_df, with_conflicting_columns
from tests.support import read_table_rows

# Synthetic test sentences.
CYRILLIC_TEXT = "Такого письма эта модель никогда раньше не видела"
CHINESE_TEXT = "这是一段模型从未见过的文字，它不应该被接受。"
OUT_OF_VOCABULARY_TEXT = (
    "Quarterly figures from the northern warehouse were published yesterday"
)


@pytest.fixture(scope="module")
def model(spark, medium_folder):
    docs = spark.read.parquet(f"{medium_folder}/documents.parquet")
    return LanguageModel.fit(with_conflicting_columns(docs).filter("doc_id >= 300"))


@pytest.fixture(scope="module")
def unseen_words(medium_folder):
    """Map each language to the words of its longest held-out line, repeated nine times."""
    lines = [
        (len(line), doc["lang"], line)
        for doc in read_table_rows(medium_folder, "documents")[:300]
        for line in doc["text"].split("\n")
        if len(set(line.split())) > 0.6 * len(line.split())
    ]
    return {lang: line.split() * 9 for _, lang, line in sorted(lines)}


def test_filter_keeps_only_scripts_used_by_known_languages(spark, medium_folder):
    sample = spark.read.parquet(f"{medium_folder}/documents.parquet")
    rows = [
        (-1, CYRILLIC_TEXT, "ru"),
        (-2, CYRILLIC_TEXT, None),
        (-3, CHINESE_TEXT * 50, None),
    ]
    docs = sample.union(create_documents_df(spark, rows, "doc_id text lang"))
    filtered_docs = filter_by_language(spark, docs, medium_folder).filter("doc_id < 0")
    assert {row.doc_id for row in filtered_docs.collect()} == {-1, -2}
