"""Convert MLlib vectors to NumPy rows via their underlying structs, which keep sparse vectors compact."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, transform, unwrap_udt

_SPARSE_VECTOR_TYPE = 0


def to_vector_struct(vector_col: str) -> Column:
    """Unwrap a vector column into its underlying struct.

    Dense vectors get empty indices instead of nulls, which Spark is slow to write to Arrow.
    """

    def fill_null_indices(vector: Column) -> Column:
        return vector.withField("indices", coalesce(vector["indices"], array()))

    # Passing the vector as a lambda argument evaluates it once rather than once per field.
    return transform(array(unwrap_udt(vector_col)), fill_null_indices)[0]


def to_dense_matrix(vectors: pa.StructArray) -> np.ndarray:
    """Convert one or more equal-sized vectors (dense, sparse or mixed) to a matrix with one row per vector."""
    values = vectors.field("values")
    is_sparse = vectors.field("type").to_numpy() == _SPARSE_VECTOR_TYPE
    entries = values.flatten().to_numpy()
    if not is_sparse.any():
        return entries.reshape(len(vectors), -1)
    matrix = np.zeros((len(vectors), vectors.field("size")[is_sparse.argmax()].as_py()))
    row_indices = np.repeat(np.arange(len(vectors)), values.value_lengths().to_numpy())
    is_sparse_entry = is_sparse[row_indices]
    matrix[~is_sparse] = entries[~is_sparse_entry].reshape(-1, matrix.shape[1])
    matrix[
        row_indices[is_sparse_entry], vectors.field("indices").flatten().to_numpy()
    ] = entries[is_sparse_entry]
    return matrix
