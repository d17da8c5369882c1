"""Shadow scoring with every registered model to assess the impact of a promotion or rollback."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, arrow_udf, avg, col, expr

from lapsecast.features.catalogue import FEATURES
from lapsecast.functions.literals import typed_literal
from lapsecast.models.fitted import load_model
from lapsecast.models.registry import get_champion_version
from lapsecast.models.stumps import StumpModel
from lapsecast.operators.reshape import union_all
from lapsecast.scoring.bands import band_count_exprs, risk_level
from lapsecast.session import materialize

# Limits task size, since all models in a pass are serialized with each of its tasks.
VERSIONS_PER_PASS = 500


def _stump_probabilities(models: Sequence[StumpModel]) -> Column:
    """Return an array column with one probability per model.

    A single expression for dozens of models would exceed the JVM method size limit, so the stumps are evaluated
    in a vectorized Arrow UDF instead.
    """
    intercepts = np.array([model.intercept for model in models])
    stumps = [
        (model_index, FEATURES.index(feature), split, below, above)
        for model_index, model in enumerate(models)
        for feature, split, below, above in model.stumps
    ]

    @arrow_udf("array<double>")
    def predict_probabilities(*columns: pa.Array) -> pa.Array:
        values = [column.to_numpy() for column in columns]
        log_odds = np.repeat(intercepts[:, None], len(values[0]), axis=1)
        for model_index, feature_index, split, below, above in stumps:
            log_odds[model_index] += np.where(
                values[feature_index] < split, below, above
            )
        offsets = np.arange(len(values[0]) + 1, dtype=np.int32) * len(intercepts)
        return pa.ListArray.from_arrays(
            offsets, (1 / (1 + np.exp(-log_odds))).T.ravel()
        )

    return predict_probabilities(*FEATURES)


def _iter_version_batches(versions: DataFrame) -> Iterator[list[dict]]:
    remaining = versions
    while rows := remaining.orderBy("version").limit(VERSIONS_PER_PASS).collect():
        yield [row.asDict(recursive=True) for row in rows]
        remaining = versions.filter(col("version") > rows[-1]["version"])


def _score_with_champion(
    matrix: DataFrame, versions: Sequence[dict], champion: dict
) -> DataFrame:
    """Return (version, probability, serving) per student and version, where `serving` is the champion's probability."""
    unique_versions = {
        version["version"]: version for version in (*versions, champion)
    }.values()
    inline_versions = [
        version for version in unique_versions if not version.get("model_path")
    ]
    saved_versions = [
        version for version in unique_versions if version.get("model_path")
    ]
    version_numbers = [
        version["version"] for version in inline_versions + saved_versions
    ]

    scored_df = matrix.withColumn(
        "all",
        _stump_probabilities(
            [StumpModel.from_version(version) for version in inline_versions]
        ),
    )
    for version in saved_versions:
        scored_df = load_model(matrix.sparkSession, version["model_path"]).score(
            scored_df
        )
        scored_df = scored_df.withColumn(
            "all", array_append("all", col("probability"))
        ).drop("probability")

    champion_expr = f"all[{version_numbers.index(champion['version'])}] AS serving"
    exploded_df = scored_df.selectExpr(
        champion_expr, "posexplode(all) AS (index, probability)"
    )
    versioned_df = exploded_df.withColumn(
        "version", typed_literal(version_numbers, "array<bigint>")[col("index")]
    )
    return versioned_df.filter(
        col("version").between(versions[0]["version"], versions[-1]["version"])
    )


def compare_with_champion(matrix: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each version's risk band counts, mean probability and differences from the champion.

    The feature matrix is scanned once per batch of `VERSIONS_PER_PASS` versions.
    """
    champion = get_champion_version(versions)
    version_batches = list(_iter_version_batches(versions))
    matrix = materialize(matrix) if len(version_batches) > 1 else matrix
    level_columns = {
        "risk_level": risk_level(col("probability")),
        "serving_level": risk_level(col("serving")),
    }
    scored_df = union_all(
        _score_with_champion(matrix, batch, champion) for batch in version_batches
    ).withColumns(level_columns)
    return (
        union_all([scored_df, versions.select("version")])
        .groupBy("version")
        .agg(
            (col("version") == champion["version"]).alias("is_champion"),
            *band_count_exprs(),
            avg("probability").alias("mean_probability"),
            expr("count_if(risk_level != serving_level) AS n_band_changed"),
            expr(
                "count_if(risk_level = 'high' AND serving_level != 'high') AS n_newly_high"
            ),
            expr("avg(abs(probability - serving)) AS mean_abs_difference"),
        )
    )
