"""Compute risk factors and recommendations per student. All transformations are row-wise and need no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bround,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    lit,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from lapsecast.functions.compiling import isolate_codegen
from lapsecast.functions.literals import typed_literal
from lapsecast.functions.numbers import COMPARISON_PLACES, comparable, round_half_even
from lapsecast.scoring.rules import GENERAL_ADVICE, RULES, URGENT_PREFIX, RiskRule

TOP_FACTORS = 5
SEVERITY_DECIMALS = 4


def _severity(deviation: Column, threshold: Column, importance: Column) -> Column:
    return F.abs(deviation) / greatest(threshold, lit(1.0)) * importance


def with_risk_factors(
    matrix: DataFrame,
    importances: Mapping[str, float],
    rules: Sequence[RiskRule] = RULES,
) -> DataFrame:
    """Add `risk_factors`: the violated rules as (rule, feature, value, threshold, severity), most severe first.

    Severity is `abs(value - threshold) / max(threshold, 1)`, weighted by the model's feature importance.
    `rule` is the zero-based index into `rules` and is used as the tiebreaker.
    """
    weighted_rules = [
        rule._asdict() | {"importance": importances.get(rule.feature, 0.0)}
        for rule in rules
    ]
    rule_lookup = typed_literal(
        weighted_rules,
        "array<struct<feature string, unhealthy string, threshold double, importance double>>",
    )
    values = transform(
        expr(f"array({', '.join(f'double({rule.feature})' for rule in rules)})"),
        comparable,
    )

    def evaluate_rule(value: Column, index: Column) -> Column:
        rule = rule_lookup[index]
        deviation = value - rule["threshold"]
        negated_severity = -round_half_even(
            _severity(deviation, rule["threshold"], rule["importance"]),
            SEVERITY_DECIMALS,
        )
        factor = struct(
            negated_severity.alias("mildness"),
            index.alias("rule"),
            value.alias("value"),
        )
        return when(
            when(rule["unhealthy"] == "above", deviation > 0).otherwise(deviation < 0),
            factor,
        )

    def enrich_factor(factor: Column) -> Column:
        rule = rule_lookup[factor["rule"]]
        return struct(
            factor["rule"].alias("rule"),
            rule["feature"].alias("feature"),
            factor["value"].alias("value"),
            rule["threshold"].alias("threshold"),
            (-factor["mildness"]).alias("severity"),
        )

    violations = sort_array(array_compact(transform(values, evaluate_rule)))
    return matrix.withColumn("risk_factors", transform(violations, enrich_factor))


def with_top_rules(
    matrix: DataFrame,
    importances: Mapping[str, float],
    rules: Sequence[RiskRule] = RULES,
) -> DataFrame:
    """Add `rules`: just the rule indices of the `top_factors` that `with_risk_factors` would produce.

    Builds separate expressions for each rule. These take longer to plan than a higher-order function over all rules,
    but use codegen instead of interpreted evaluation, which pays off when each student is explained many times.
    """
    deviations, severities, factors = [], [], []
    for index, rule in enumerate(rules):
        deviation = col("_excess")[index]
        severity = col("_severity")[index]
        threshold = lit(float(rule.threshold))
        importance = lit(float(importances.get(rule.feature, 0.0)))
        deviations.append(comparable(col(rule.feature).cast("double")) - threshold)
        is_violated = deviation > 0 if rule.unhealthy == "above" else deviation < 0
        severities.append(
            when(is_violated, _severity(deviation, threshold, importance))
        )
        factor = struct(
            (-round_half_even(severity, SEVERITY_DECIMALS)).alias("mildness"),
            lit(index).alias("rule"),
        )
        factors.append(when(severity.isNotNull(), factor))
    # Rules that are not violated are null and sort first, so start the slice after them.
    null_count = expr(
        " + ".join(f"int(_severity[{index}] IS NULL)" for index in range(len(rules)))
    )
    top_rules = F.slice(
        sort_array(array(*factors))["rule"], null_count + 1, TOP_FACTORS
    )
    return (
        matrix.withColumn("_excess", isolate_codegen(array(*deviations)))
        .withColumn("_severity", isolate_codegen(array(*severities)))
        .withColumn("rules", isolate_codegen(top_rules))
        .drop("_excess", "_severity")
    )


def format_factor_value(factor: Column, rules: Sequence[RiskRule] = RULES) -> Column:
    """Format a factor's value in its rule's style. Rounding is half-even and the output is locale-independent."""
    style = typed_literal([rule.style for rule in rules], "array<string>")[
        factor["rule"]
    ]
    decimal_value = factor["value"].cast(f"decimal(30, {COMPARISON_PLACES})")
    return (
        when(style == "whole", factor["value"].cast("long").cast("string"))
        .when(
            style == "percent",
            concat(bround(decimal_value * 100).cast("string"), lit("%")),
        )
        .when(style == "decimal", bround(decimal_value, 1).cast("string"))
    )


def format_factor_message(factor: Column, rules: Sequence[RiskRule] = RULES) -> Column:
    """Render the rule's message template with the factor's formatted value."""
    template = typed_literal([rule.message for rule in rules], "array<string>")[
        factor["rule"]
    ]
    return replace(
        template, lit("{}"), coalesce(format_factor_value(factor, rules), lit(""))
    )


def top_factors() -> Column:
    """Return up to `TOP_FACTORS` of the most severe `risk_factors`."""
    return F.slice("risk_factors", 1, TOP_FACTORS)


def published_factors(rules: Sequence[RiskRule] = RULES) -> Column:
    """Return the top factors in the published schema: feature, value (2 decimals), threshold, severity, message."""
    return transform(
        top_factors(),
        lambda factor: struct(
            factor["feature"].alias("feature"),
            round_half_even(factor["value"], 2).alias("value"),
            factor["threshold"].alias("threshold"),
            factor["severity"].alias("severity"),
            format_factor_message(factor, rules).alias("message"),
        ),
    )


def with_recommendation(df: DataFrame, rules: Sequence[RiskRule] = RULES) -> DataFrame:
    """Add `top_factor`, the `advice` key, the `urgent` flag and the `recommendation` text."""
    advice_by_feature = {rule.feature: rule.advice for rule in rules if rule.advice}
    top_factor = col("top_factor")
    level = col("risk_level")
    advice_key = (
        when(level == "low", "engaged")
        .when(top_factor.isNull(), "monitor")
        .when(top_factor.isin(*advice_by_feature), top_factor)
    )
    advice_text = typed_literal(
        GENERAL_ADVICE | advice_by_feature, "map<string, string>"
    )[col("advice")]
    return (
        df.withColumn("top_factor", expr("get(risk_factors, 0).feature"))
        .withColumns(
            {
                "advice": advice_key.otherwise("generic"),
                "urgent": (level == "high") & top_factor.isNotNull(),
            }
        )
        .withColumn(
            "recommendation",
            concat(when(col("urgent"), URGENT_PREFIX).otherwise(""), advice_text),
        )
    )
