"""Predefined scoring queries that apply the registered champion model to a directory of Parquet source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from lapsecast.dates import NOW
from lapsecast.features.matrix import feature_matrix
from lapsecast.models.registry import ServingModel, load_champion
from lapsecast.operators.ordering import assign_global_ranks
from lapsecast.scoring.bands import risk_sort_order, with_risk_scores
from lapsecast.scoring.explain import (
    TOP_FACTORS,
    format_factor_message,
    format_factor_value,
    top_factors,
    with_recommendation,
    with_risk_factors,
)
from lapsecast.scoring.predictions import predict_all
from lapsecast.scoring.shadow import compare_with_champion
from lapsecast.session import run_concurrently
from lapsecast.sources.datasets import extract_folder
from lapsecast.sources.warehouse import read_table


def _matrix_and_champion(
    spark: SparkSession, data_dir: str, now: datetime
) -> tuple[DataFrame, ServingModel]:
    matrix, champion = run_concurrently(
        spark,
        lambda: feature_matrix(extract_folder(spark, data_dir), now),
        lambda: load_champion(read_table(spark, data_dir, "model_versions")),
    )
    return matrix, champion


def champion_scores(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each student's dropout probability, risk band and rank."""
    matrix, champion = _matrix_and_champion(spark, data_dir, now)
    scores = with_risk_scores(matrix, champion.model).select(
        "user_id", "dropout_probability", "risk_level"
    )
    ranked_df, _ = assign_global_ranks(scores, risk_sort_order(), "risk_rank")
    return ranked_df.withColumn("model_version", lit(champion.model_version))


def risk_factors(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return each student's rule violations, weighted by feature importance and ranked by severity."""
    matrix, champion = _matrix_and_champion(spark, data_dir, now)
    factors_df = with_risk_factors(matrix, champion.model.importances)
    return factors_df.selectExpr(
        "user_id", "posexplode(risk_factors) AS (index, factor)"
    ).selectExpr(
        "user_id",
        "factor.feature",
        "factor.value",
        "factor.threshold",
        "factor.severity",
        "index + 1 AS factor_rank",
        f"index < {TOP_FACTORS} AS is_top",
    )


def factor_messages(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return formatted messages for each student's top risk factors."""
    matrix, champion = _matrix_and_champion(spark, data_dir, now)
    factors_df = with_risk_factors(matrix, champion.model.importances)
    factor = col("factor")
    return factors_df.select(
        "user_id", posexplode(top_factors()).alias("index", "factor")
    ).select(
        "user_id",
        (col("index") + 1).alias("factor_rank"),
        "factor.feature",
        format_factor_value(factor).alias("shown"),
        format_factor_message(factor).alias("message"),
    )


def recommendations(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the recommended admin action for each student, based on their risk band and top risk factor."""
    matrix, champion = _matrix_and_champion(spark, data_dir, now)
    factors_df = with_risk_factors(
        with_risk_scores(matrix, champion.model), champion.model.importances
    )
    recommendations_df = with_recommendation(factors_df)
    return recommendations_df.select(
        "user_id", "risk_level", "top_factor", "advice", "urgent", "recommendation"
    )


def prediction_records(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return full prediction records without publishing them, with one array column per `top_risk_factors` field."""
    champion = load_champion(read_table(spark, data_dir, "model_versions"))
    records = predict_all(extract_folder(spark, data_dir), champion.model, now)
    factor_fields = records.schema["top_risk_factors"].dataType.elementType.names
    factor_exprs = [
        f"top_risk_factors.{name} AS factor_{name}" for name in factor_fields
    ]
    return records.selectExpr("* EXCEPT (top_risk_factors)", *factor_exprs)


def shadow_scores_by_version(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Score students as of `now` with every registered model version and compare each with the champion."""
    matrix = feature_matrix(extract_folder(spark, data_dir), now)
    return compare_with_champion(matrix, read_table(spark, data_dir, "model_versions"))
