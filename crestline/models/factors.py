"""Statistical factor model of daily returns: principal components of the stocks' return vectors.

There are many stocks but at most 366 dates, so tasks accumulate a date-by-date Gram matrix, and
only that small matrix is decomposed. The solution is exact for any number of stocks.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, size

from crestline.plans.return_series import MAX_SERIES_DAYS, to_unit_vectors


def _partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((MAX_SERIES_DAYS, MAX_SERIES_DAYS))
    for batch in batches:
        vectors = to_unit_vectors(batch["ages"], batch["returns"])
        gram += vectors.T @ vectors
    cells = np.flatnonzero(np.tril(gram))
    yield pa.record_batch({"cell": cells, "product": gram.flat[cells]})


def _top_eigenvectors(gram: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` eigenvectors as columns, each with its largest-magnitude entry positive."""
    if not gram.size:
        return np.empty((0, k))
    top_vectors = np.linalg.eigh(gram, UPLO="L").eigenvectors[:, ::-1][:, :k]
    return top_vectors * np.sign(
        top_vectors[np.abs(top_vectors).argmax(axis=0), range(k)]
    )


def fit(series: DataFrame, num_factors: int = 3) -> DataFrame:
    """Fit orthonormal factors and return their values per date, largest eigenvalue first."""
    vectors = series.select("ages", "returns")
    partial_grams = vectors.mapInArrow(_partial_gram, "cell long, product double")
    cells = (
        partial_grams.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    gram = np.zeros((MAX_SERIES_DAYS, MAX_SERIES_DAYS))
    gram.flat[cells["cell"].to_numpy()] = cells["product"].to_numpy()

    ages = np.flatnonzero(gram.diagonal())
    eigenvectors = _top_eigenvectors(gram[np.ix_(ages, ages)], num_factors)
    as_of_row = series.select("as_of").first()
    dates = pa.array(
        [as_of_row.as_of - timedelta(days=int(age)) for age in ages], pa.date32()
    )
    factor_values = {f"factor_{i + 1}": eigenvectors[:, i] for i in range(num_factors)}
    factor_table = pa.table({"trade_date": dates, "age": ages, **factor_values})
    return series.sparkSession.createDataFrame(factor_table)


def compute_loadings(factor_values: DataFrame, series: DataFrame) -> DataFrame:
    """Compute each stock's factor loadings and the share of its variance they explain."""
    factors_pdf = factor_values.drop("trade_date").toPandas().set_index("age")
    basis = factors_pdf.reindex(range(MAX_SERIES_DAYS), fill_value=0.0).to_numpy()
    loading_cols = [name.replace("factor", "loading") for name in factors_pdf.columns]

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = to_unit_vectors(batch["ages"], batch["returns"]) @ basis
            passthrough = {name: batch[name] for name in ("symbol", "return_count")}
            yield pa.record_batch(passthrough | dict(zip(loading_cols, loadings.T)))

    schema = "symbol string, return_count long, " + ", ".join(
        f"{name} double" for name in loading_cols
    )
    return (
        series.withColumn("return_count", size("returns").cast("long"))
        .mapInArrow(project_batches, schema)
        .withColumn(
            "explained_share",
            least(sum(F.pow(name, 2) for name in loading_cols), lit(1.0)),
        )
    )
