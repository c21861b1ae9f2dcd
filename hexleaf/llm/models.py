"""Save and load fitted classifiers for reuse across corpora. A model is a dataclass of arrays and scalars."""

from dataclasses import fields
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a model to a new directory as Parquet, with one row per field in NumPy format. Nothing is pickled."""
    field_names = [field.name for field in fields(model)]
    table = pa.table(
        {
            "field": field_names,
            "content": [_serialize_value(getattr(model, name)) for name in field_names],
        }
    )
    spark.createDataFrame(table).write.parquet(path)


def load_model[Model](
    spark: SparkSession, model_class: type[Model], path: str
) -> Model:
    """Load a saved `model_class` instance. Raise ValueError if the stored field names do not match the class."""
    stored_values = {
        row.field: np.load(BytesIO(row.content))
        for row in spark.read.parquet(path).collect()
    }
    field_types = {field.name: field.type for field in fields(model_class)}
    if stored_values.keys() != field_types.keys():
        raise ValueError(f"{path} does not hold a {model_class.__name__}")
    native_values = {
        name: field_types[name](value.tolist())
        for name, value in stored_values.items()
        if field_types[name] is not np.ndarray
    }
    return model_class(**stored_values | native_values)


def _serialize_value(value: object) -> bytes:
    buffer = BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return buffer.getvalue()
