"""Save and load trained models, so later jobs can score new documents with the same weights and no labels."""

import io
from dataclasses import fields
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from touchline.llm.language import LanguageModel
from touchline.llm.toxicity import ToxicityModel

Model = TypeVar("Model", LanguageModel, ToxicityModel)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write ``model`` to a new single-row Parquet table, with one NumPy-serialized column per field."""
    columns = {
        field.name: [_serialize_array(getattr(model, field.name))]
        for field in fields(model)
    }
    spark.createDataFrame(pa.table(columns)).write.parquet(path)


def load_model(spark: SparkSession, kind: type[Model], path: str) -> Model:
    """Load a model written by :func:`save_model`. Pickle is disabled, so a model file cannot execute code."""
    model_df = spark.read.parquet(path)
    if model_df.columns != [field.name for field in fields(kind)]:
        raise ValueError(f"{path} holds no {kind.__name__}")
    return kind(
        *map(_decoded, model_df.first(), (field.type for field in fields(kind)))
    )


def _serialize_array(value: object) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return buffer.getvalue()


def _decoded(content: bytes, kind: type) -> object:
    array = np.load(io.BytesIO(content), allow_pickle=False)
    return array if kind is np.ndarray else kind(array.tolist())
