"""Jobs that fit a model and write it along with its per-move output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscope.models import embedding, prediction
from plyscope.models.features import model_matrix
from plyscope.models.pca import DEFAULT_COMPONENTS, PrincipalComponents
from plyscope.operators.moves import with_gold_features
from plyscope.plans.concurrency import run_concurrently
from plyscope.sources.catalog import read_gold
from plyscope.sources.scratch import staged
from plyscope.sources.table import publish


def run_pca(
    spark: SparkSession,
    gold_path: str,
    output_path: str,
    num_components: int = DEFAULT_COMPONENTS,
) -> DataFrame:
    """Fit PCA on a gold table, write ``variance``, ``loadings`` and ``projection``, and return the projection.

    Gold is scanned twice, without its tensor columns, and is never shuffled.
    """
    matrix = model_matrix(read_gold(spark, gold_path))
    model = PrincipalComponents.fit(matrix, num_components)
    projection, _, _ = run_concurrently(
        spark,
        lambda: publish(model.transform(matrix), f"{output_path}/projection"),
        lambda: publish(
            model.variance_profile(spark).coalesce(1), f"{output_path}/variance"
        ),
        lambda: publish(model.loadings(spark).coalesce(1), f"{output_path}/loadings"),
    )
    return projection


def build_design_matrix(silver: DataFrame, output_path: str) -> DataFrame:
    """Write the scaled sparse ``matrix`` of move and board features and its ``columns`` profile; return the profile."""
    spark = silver.sparkSession
    with staged(
        spark, embedding.build_wide_features(with_gold_features(silver)), "wide"
    ) as wide_features:
        scaler = embedding.WideScaler.fit(wide_features)
        publish(scaler.transform(wide_features), f"{output_path}/matrix")
    return publish(scaler.profile(spark).coalesce(1), f"{output_path}/columns")


def embed_boards(
    silver: DataFrame, output_path: str, dimensions: int = embedding.DEFAULT_DIMENSIONS
) -> DataFrame:
    """Embed moves with their boards, write per-move ``coordinates`` and the ``variance`` profile; return the profile."""
    spark = silver.sparkSession
    with staged(
        spark, embedding.build_wide_features(with_gold_features(silver)), "wide"
    ) as wide_features:
        model = embedding.BoardEmbedding.fit(wide_features, dimensions)
        publish(model.transform(wide_features), f"{output_path}/coordinates")
    return publish(model.variance_profile(spark).coalesce(1), f"{output_path}/variance")


def classify_errors(
    delivered: DataFrame, output_path: str, num_folds: int = 3
) -> DataFrame:
    """Predict an out-of-fold error probability for every move.

    Writes and returns ``predictions``. Also writes ``quality``, which compares their ROC AUC with a sharpness baseline.
    """
    with staged(
        delivered.sparkSession,
        prediction.build_move_features(delivered, num_folds),
        "situations",
    ) as features:
        predictions = publish(
            prediction.cross_val_predict(features, num_folds),
            f"{output_path}/predictions",
        )
    publish(
        prediction.compute_roc_auc(predictions, "probability", "total_chance"),
        f"{output_path}/quality",
    )
    return predictions


def forecast_errors(
    delivered: DataFrame, output_path: str, num_folds: int = 5, sequence_length: int = 4
) -> DataFrame:
    """Forecast, after every move, how soon the next error occurs, using the game history up to that move.

    The last ``sequence_length`` plies also provide per-ply features. One fold of games is ``held_out`` of training.
    Writes and returns ``forecasts``. Also writes the holdout metrics to ``quality`` and saves the forest under
    ``models``, using the model ID recorded in ``quality``.
    """
    spark = delivered.sparkSession
    dataset = (
        prediction.build_move_sequences(delivered, num_folds, sequence_length)
        .withColumn("held_out", F.col("fold") == 0)
        .drop("fold")
    )
    with staged(spark, dataset, "sequences") as sequences:
        training = sequences.filter(~F.col("held_out"))
        if training.isEmpty():
            uniform_probabilities = dict.fromkeys(
                prediction.FORECASTS, F.lit(1 / len(prediction.FORECASTS))
            )
            return publish(
                sequences.drop("features").withColumns(uniform_probabilities),
                f"{output_path}/forecasts",
            )
        model = prediction.fit_forecaster(training)
        forecasts, _ = run_concurrently(
            spark,
            lambda: publish(
                prediction.forecast(model, sequences), f"{output_path}/forecasts"
            ),
            lambda: model.save(f"{output_path}/models/{model.uid}"),
        )
    metrics = prediction.evaluate_forecasts(forecasts.filter("held_out"))
    publish(metrics.withColumn("model", F.lit(model.uid)), f"{output_path}/quality")
    return forecasts
