"""Column expressions for building Spark ML vectors."""

from __future__ import annotations

import json

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, from_json, lit, struct, to_json
from pyspark.sql.types import ArrayType, StructField, StructType

_SPARSE_LAYOUT = 0


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from an ascending array of indices and an array of their values.

    Spark can't cast to its vector type, but it can parse one from JSON. This keeps the conversion
    in the JVM and avoids materializing a dense array.
    """
    fields = struct(
        lit(_SPARSE_LAYOUT).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    wrapper_schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(fields.alias("vector"))), wrapper_schema)["vector"]


def indicator_vector(size: int, indices: Column) -> Column:
    """Build a sparse multi-hot vector with 1 at ``indices``, which must be ascending."""
    return sparse_vector(size, indices, array_repeat(lit(1), F.size(indices)))


def unit_vectors(size: int) -> Column:
    """Build a constant array whose element ``n`` is the sparse one-hot vector for index ``n``."""
    fields = {"type": _SPARSE_LAYOUT, "size": size, "values": [1]}
    vectors = [fields | {"indices": [index]} for index in range(size)]
    return from_json(lit(json.dumps(vectors)), ArrayType(VectorUDT()))


def with_vector_size(vector: Column, name: str, size: int) -> Column:
    """Alias a vector column with size metadata so that Spark ML doesn't run a job to infer it."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})
