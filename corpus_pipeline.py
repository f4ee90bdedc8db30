"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage writes its output to Parquet and the next stage reads it back. This limits recomputation
after an executor failure to part of one stage, and keeps the documents referenced by the sequences
available after the run.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm import stages
from hirelake.session import build_session
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.tables import TableFolder

STAGES = [
    ("language", stages.filter_by_language),
    ("quality", stages.filter_by_quality),
    ("near_duplicates", stages.remove_near_duplicates),
    ("personal_data", stages.redact_pii),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to a subdirectory of ``output_dir`` named after the stage. ``output_dir``
    defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or scratch_folder(spark, "corpus")
    docs_df = TableFolder(spark, sf_dir).read("documents", spread=True)
    for stage_name, stage in STAGES:
        stage(spark, docs_df, sf_dir).write.parquet(f"{output_dir}/{stage_name}")
        docs_df = spark.read.parquet(f"{output_dir}/{stage_name}")
    return docs_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and pack a corpus.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
