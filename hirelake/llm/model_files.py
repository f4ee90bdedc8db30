"""Save and load fitted models, so later batches are scored consistently without retraining.

A model is stored as a Parquet directory with one row per array, on any file system Spark supports.
Nothing is pickled, so loading executes no code. Model size does not grow with the corpus.
"""

import io
import json

import numpy as np
from pyspark.sql import SparkSession

from hirelake.frames import collect_bounded, create_local_df
from hirelake.llm.language import HASH_BITS, LanguageModel
from hirelake.llm.pii.field import Field
from hirelake.llm.pii.tagger import Tagger
from hirelake.llm.quality.model import FEATURES, QualityModel

Model = LanguageModel | QualityModel | Tagger

MAX_ARRAYS = 1_000

_MODEL_SCHEMA = {"kind": "string", "place": "int", "name": "string", "values": "binary"}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write a language model, quality model or tagger to a new directory."""
    rows = [
        {
            "kind": type(model).__name__,
            "place": index,
            "name": name,
            "values": _to_bytes(values),
        }
        for index, (name, values) in enumerate(_model_to_arrays(model).items())
    ]
    create_local_df(spark, rows, _MODEL_SCHEMA).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``. Its results are identical to the original's."""
    rows = collect_bounded(
        spark.read.parquet(path).select(*_MODEL_SCHEMA), MAX_ARRAYS, "arrays"
    )
    arrays = {
        row.name: np.load(io.BytesIO(row.values), allow_pickle=False)
        for row in sorted(rows, key=lambda row: row.place)
    }
    match sorted({row.kind for row in rows}):
        case ["LanguageModel"]:
            languages = tuple(arrays.pop("languages").tolist())
            log_ratios = np.array(list(arrays.values()), np.float32).reshape(
                -1, 1 << HASH_BITS
            )
            return LanguageModel(languages, np.ascontiguousarray(log_ratios.T))
        case ["QualityModel"]:
            if tuple(arrays.pop("features")) != FEATURES:
                raise ValueError(
                    f"the model in {path} was fitted to other text statistics"
                )
            bin_edges = [arrays.pop(feature) for feature in FEATURES]
            terms = {tuple(json.loads(name)): table for name, table in arrays.items()}
            return QualityModel(bin_edges, terms)
        case ["Tagger"]:
            return Tagger(Field(**arrays))
    raise ValueError(f"{path} does not hold one model")


def _model_to_arrays(model: Model) -> dict[str, np.ndarray]:
    match model:
        case LanguageModel(languages, log_ratios):
            columns = {
                f"log_ratios {i}": column for i, column in enumerate(log_ratios.T)
            }
            return {"languages": np.array(languages, str)} | columns
        case QualityModel(bin_edges, terms):
            edges_by_feature = dict(zip(FEATURES, bin_edges, strict=True))
            tables = {json.dumps(features): table for features, table in terms.items()}
            return {"features": np.array(FEATURES)} | edges_by_feature | tables
        case Tagger(crf):
            return {"weights": crf.weights, "tables": crf.tables}
    raise TypeError(f"cannot save a {type(model).__name__}")


def _to_bytes(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
