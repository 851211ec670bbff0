"""Randomised SVD of a distributed sparse matrix stored as DataFrame rows.

Uses subspace iteration, following Halko, Martinsson and Tropp (2011). The matrix is multiplied on
the executors; the driver collects only a column sketch whose size is independent of the row count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_OVERSAMPLING = 16
_BAND_COLUMNS = 1024
_SLICE_ROWS = 512


def compute_truncated_svd(
    matrix: DataFrame, n_columns: int, rank: int, iterations: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `rank` largest singular values and their right singular vectors, as columns.

    Each row of `matrix` has `columns` (non-empty array<int>) and matching `values` (array<float>).
    """
    sketch_width = min(rank + _OVERSAMPLING, n_columns)
    sketch = np.random.default_rng(0).standard_normal(
        (n_columns, sketch_width), np.float32
    )
    for _ in range(iterations + 1):
        basis = np.linalg.qr(sketch).Q
        sketch = _gram_product(matrix, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    top_indices = np.flatnonzero(eigenvalues > 1e-5 * eigenvalues.max(initial=0))[::-1][
        :rank
    ]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


def _gram_product(matrix: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute `matrix.T @ matrix @ basis`, summing the partial products by band of columns."""
    broadcast_basis = matrix.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(broadcast_basis.value.shape, np.float32)
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                _accumulate_gram_product(
                    product, batch.slice(start, _SLICE_ROWS), broadcast_basis.value
                )
        for start in range(0, len(product), _BAND_COLUMNS):
            band = product[start : start + _BAND_COLUMNS].tobytes()
            yield pa.record_batch({"start": [start], "band": [band]})

    def sum_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.float32(0)
        for batch in batches:
            total += sum(
                np.frombuffer(band.as_buffer(), np.float32) for band in batch["band"]
            )
        yield pa.record_batch({"start": batch["start"][:1], "band": [total.tobytes()]})

    schema = "start bigint, band binary"
    bands = (
        matrix.mapInArrow(multiply_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_bands, schema)
    )
    product = b"".join(band for _, band in sorted(bands.collect()))
    broadcast_basis.destroy()
    return np.frombuffer(product, np.float32).reshape(basis.shape)


def _accumulate_gram_product(
    product: np.ndarray, batch: pa.RecordBatch, basis: np.ndarray
) -> None:
    lengths = batch["columns"].value_lengths().to_numpy()
    active_columns, local_indices = np.unique(
        batch["columns"].flatten().to_numpy(), return_inverse=True
    )
    dense = np.zeros((len(batch), len(active_columns)), np.float32)
    dense[np.repeat(np.arange(len(batch)), lengths), local_indices] = (
        batch["values"].flatten().to_numpy()
    )
    product[active_columns] += dense.T @ (dense @ basis[active_columns])
