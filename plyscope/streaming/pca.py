"""Incremental PCA over a stream, without reprocessing earlier batches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plyscope.models.features import FEATURES
from plyscope.models.moments import Moments, column_moments
from plyscope.models.pca import DEFAULT_COMPONENTS, PrincipalComponents
from plyscope.sources.table import Table
from plyscope.streaming import feeds
from plyscope.streaming.state import advance

# The model stores the cumulative moments, one row per feature. The components can be derived from them exactly.
_MODEL_TABLE = Table({"feature": "string", "moments": "array<double>"})


def start_pca(
    matrix: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Merge each batch of model matrix rows into the model saved at ``<output>/model``."""
    spark = matrix.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_moments(state_df: DataFrame) -> DataFrame:
            moments = (
                _load_moments(state_df)
                .merge(column_moments(batch_df, FEATURES))
                .to_array()
            )
            return spark.createDataFrame(
                pa.table({"feature": FEATURES, "moments": moments.T.tolist()})
            ).coalesce(1)

        _MODEL_TABLE.overwrite(
            advance(spark, _MODEL_TABLE, f"{output}/state", batch_id, merge_moments),
            f"{output}/model",
        )

    return feeds.start(matrix.select(*FEATURES), output, process_batch, interval)


def read_pca(
    spark: SparkSession, output: str, num_components: int = DEFAULT_COMPONENTS
) -> PrincipalComponents:
    """Return the principal components of all rows processed so far."""
    return PrincipalComponents.of(
        _load_moments(_MODEL_TABLE.read_or_empty(spark, f"{output}/model")),
        num_components,
    )


def _load_moments(model_df: DataFrame) -> Moments:
    moments_by_feature = dict(model_df.take(len(FEATURES)))
    if not moments_by_feature:
        return Moments.empty(len(FEATURES))
    return Moments.from_array(
        np.transpose([moments_by_feature[name] for name in FEATURES])
    )
