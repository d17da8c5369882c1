"""Live rescoring for requests that cannot be served from a fresh published run."""

import math
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    transform,
)

from lapsecast.features.matrix import SharedTotals, features_as_of
from lapsecast.features.spans import DAY_COUNTERS, build_feature_spans
from lapsecast.functions.literals import typed_literal
from lapsecast.functions.times import instant
from lapsecast.models.registry import Model
from lapsecast.operators.intervals import (
    BOUND_COLUMNS,
    filter_top_k_candidates,
    sum_covering_intervals,
    segment_nodes_for_position,
    segment_nodes_for_range,
)
from lapsecast.operators.ordering import assign_global_ranks
from lapsecast.operators.reshape import union_all
from lapsecast.operators.skew import lookup_join
from lapsecast.scoring.bands import PROBABILITY_DECIMALS, RISK_LEVELS, with_risk_scores
from lapsecast.scoring.explain import with_top_rules
from lapsecast.scoring.predictions import CONTACT_COLUMNS, with_explanation
from lapsecast.scoring.rules import RULES
from lapsecast.serving.dashboard import MAX_COMMON_FACTORS
from lapsecast.serving.freshness import RunTimeline
from lapsecast.serving.log import LOGGED_FIELDS
from lapsecast.serving.records import RECORD_FIELDS, usable_records
from lapsecast.serving.requests import MAX_PAGE_SIZE, build_max_size_pages
from lapsecast.session import materialize
from lapsecast.sources.datasets import RawData

# Size tasks by request count rather than bytes: a request row is tiny until it is joined to its nodes' lists.
_REQUESTS_PER_TASK = 2_000


def get_distinct_lookup_keys(lookups: DataFrame) -> DataFrame:
    """Materialize the distinct (user_id, cutoff) keys of the lookup requests."""
    return materialize(
        lookups.selectExpr("user_id", "requested_at AS cutoff").distinct()
    )


def score_lookups(
    lookups: DataFrame,
    raw: RawData,
    model: Model,
    shared_totals: SharedTotals | None = None,
) -> DataFrame:
    """Return each (request_id, user_id, requested_at) with a `found` flag and the student's full record as of
    request time. `shared_totals` holds the totals a `LiveRescorer` already computed for these lookups.
    """
    keyed_requests = lookups.selectExpr(
        "request_id", "user_id", "requested_at", "requested_at AS cutoff"
    )
    lookup_keys, totals = (
        (shared_totals.probes, shared_totals.totals)
        if shared_totals
        else (get_distinct_lookup_keys(lookups), {})
    )
    # Filtering by user may scan a dataset for hot keys, which is unnecessary when its totals are precomputed.
    pruned_raw = replace(raw, **{name: raw.activity[name].limit(0) for name in totals})
    matrix = features_as_of(
        pruned_raw.for_users(lookup_keys), lookup_keys, CONTACT_COLUMNS, totals
    )
    records = with_explanation(with_risk_scores(matrix, model), model)
    found = col("risk_level").isNotNull().alias("found")
    responses = lookup_join(keyed_requests, records, ["user_id", "cutoff"])
    return responses.select(
        "request_id", "requested_at", "user_id", found, *RECORD_FIELDS
    )


class LiveRescorer:
    """Scores all students as of each request time, to serve page and summary requests.

    A student is scored once per span of cutoffs over which their model and rule inputs are unchanged. Counts are
    running sums over the span boundaries. The few spans that are top-k candidates are ranked per node of a segment tree
    over the cutoffs, and each request merges the nodes covering its cutoff. Cost therefore scales with feature changes
    plus requests, rather than students times requests. `shared_totals`, if given, is populated in the same pass.
    """

    def __init__(
        self,
        requests: DataFrame,
        raw: RawData,
        model: Model,
        shared_totals: SharedTotals | None = None,
    ):
        cutoffs = requests.select(col("requested_at").alias("cutoff")).distinct()
        indexed_cutoffs, self._count = assign_global_ranks(
            cutoffs, ["cutoff"], "cutoff_no", start=0
        )
        self._cutoffs = materialize(indexed_cutoffs)
        self._model = model
        self.shared = shared_totals
        output_columns = dict.fromkeys(
            [*LOGGED_FIELDS, *[rule.feature for rule in RULES]]
        )
        splits = {
            name: model.splits_of(name)
            for name in DAY_COUNTERS
            if name not in output_columns
        }
        scored = with_risk_scores(
            build_feature_spans(raw, self._cutoffs, splits, shared_totals), model
        )
        self._spans = materialize(
            scored.select(*BOUND_COLUMNS, "user_id", *output_columns)
        )

    def _in_nodes(self, spans: DataFrame) -> DataFrame:
        node = explode(segment_nodes_for_range("first_no", "end_no", self._count))
        return spans.hint("rebalance").withColumn("node", node).drop(*BOUND_COLUMNS)

    def _under_nodes(self, requests: DataFrame) -> DataFrame:
        indexed_requests = lookup_join(
            requests,
            self._cutoffs.withColumnRenamed("cutoff", "requested_at"),
            ["requested_at"],
        )
        parallelism = requests.sparkSession.sparkContext.defaultParallelism
        repartitioned = indexed_requests.repartition(
            max(math.ceil(requests.count() / _REQUESTS_PER_TASK), parallelism),
            "request_id",
        )
        return repartitioned.withColumn(
            "node", explode(segment_nodes_for_position("cutoff_no", self._count))
        )

    def pages(self, routed_requests: DataFrame) -> DataFrame:
        """Return request_id, requested_at and the `page` for each routed page request."""
        spans = self._spans.select(*BOUND_COLUMNS, "user_id", *LOGGED_FIELDS)
        # Per-level candidates suffice: any student in the overall top k is also in the top k of their own level.
        candidates = filter_top_k_candidates(
            spans,
            ["risk_level"],
            expr("struct(-dropout_probability, user_id)"),
            MAX_PAGE_SIZE,
        )
        records = self._in_nodes(
            candidates.withColumn("has_subscription", col("has_subscription") == 1)
        )
        node_pages = lookup_join(
            self._under_nodes(routed_requests),
            materialize(build_max_size_pages(records, "node")),
            ["node", "level"],
        )
        truncated_pages = node_pages.selectExpr(
            "request_id", "requested_at", "size", "slice(entries, 1, size) AS entries"
        )
        page = expr(
            "slice(sort_array(flatten(collect_list(entries))), 1, size) AS page"
        )
        return (
            truncated_pages.groupBy("request_id", "requested_at", "size")
            .agg(page)
            .drop("size")
        )

    def _totals(self, spans: DataFrame) -> DataFrame:
        """Aggregate per cutoff_no: total and per-band student counts, mean probability, and `mentions` per rule."""
        # Use fixed-point integer arithmetic so that the mean is exact and rounds half to even.
        scale = 10**PROBABILITY_DECIMALS
        quotient, remainder = (
            f"(probability_sum {operator} greatest(total_students, 1))"
            for operator in ("div", "%")
        )
        mean = f"({quotient} + int(2 * {remainder} + {quotient} % 2 > total_students)) / {scale} AS avg_dropout_probability"

        band_indicators = {
            f"{level}_risk_count": expr(f"int(risk_level = '{level}')")
            for level in RISK_LEVELS
        }
        rule_indicators = {
            f"mentions_{rule_index}": array_contains("rules", rule_index).cast("int")
            for rule_index in range(len(RULES))
        }
        measures = {
            "total_students": lit(1),
            "probability_sum": expr(f"bigint(rint(dropout_probability * {scale}))"),
        }
        return sum_covering_intervals(
            spans,
            measures | band_indicators | rule_indicators,
            self._count,
            "cutoff_no",
        ).selectExpr(
            "cutoff_no",
            "total_students",
            "0L AS n_unusable",
            *band_indicators,
            mean,
            f"array({', '.join(rule_indicators)}) AS mentions",
        )

    def _with_rules_met(
        self, routed_requests: DataFrame, at_risk_spans: DataFrame
    ) -> DataFrame:
        """Return each request's cutoff_no and triggered rules (`met`), ordered by first occurrence in the ranking."""
        mentions = at_risk_spans.selectExpr(
            "*", "posexplode(rules) AS (place, rule)"
        ).selectExpr(
            *BOUND_COLUMNS,
            "rule",
            "struct(-dropout_probability, user_id, place, rule) AS mention",
        )
        candidates = self._in_nodes(
            filter_top_k_candidates(mentions, ["rule"], col("mention"), 1)
        )
        first_mentions = candidates.groupBy("node", "rule").agg(
            F.min("mention").alias("mention")
        )
        mentions_by_node = materialize(
            first_mentions.groupBy("node").agg(collect_list("mention").alias("firsts"))
        )
        ordered_rules = expr(
            "array_distinct(sort_array(flatten(collect_list(firsts))).rule) AS met"
        )
        joined = lookup_join(
            self._under_nodes(routed_requests), mentions_by_node, ["node"]
        )
        return joined.groupBy("request_id", "requested_at", "cutoff_no").agg(
            ordered_rules
        )

    def summaries(self, routed_requests: DataFrame) -> DataFrame:
        """Return request_id, requested_at and the summary columns for each routed summary request."""
        score_columns = [*BOUND_COLUMNS, "user_id", "dropout_probability", "risk_level"]
        is_at_risk = col("risk_level") != "low"
        with_rules = with_top_rules(
            self._spans.filter(is_at_risk), self._model.importances
        )
        at_risk_spans = materialize(with_rules.select(*score_columns, "rules"))
        totals = materialize(
            self._totals(
                union_all(
                    [
                        at_risk_spans,
                        self._spans.filter(~is_at_risk).select(*score_columns),
                    ]
                )
            )
        )

        rule_counts_sql = "transform(met, (rule, place) -> struct(-mentions[rule], place, rule, mentions[rule] AS count))"
        feature_names = typed_literal([rule.feature for rule in RULES], "array<string>")
        responses = lookup_join(
            self._with_rules_met(routed_requests, at_risk_spans), totals, ["cutoff_no"]
        )
        return responses.withColumn(
            "top", F.slice(sort_array(expr(rule_counts_sql)), 1, MAX_COMMON_FACTORS)
        ).select(
            "request_id",
            "requested_at",
            *totals.drop("cutoff_no", "mentions").columns,
            transform("top.rule", lambda rule_index: feature_names[rule_index]).alias(
                "top_factors"
            ),
            col("top.count").alias("top_factor_counts"),
        )


def serve_all_predictions(
    snapshots: DataFrame,
    timeline: RunTimeline,
    rescore: Callable[[datetime], DataFrame],
    now: datetime,
    force_rescore: bool = False,
) -> DataFrame:
    """Return all students' predictions at `now`, from the current run if it is fresh, else from `rescore(now)`."""
    stamp = None if force_rescore else timeline.fresh_run(now)
    scores = (
        rescore(now)
        if stamp is None
        else usable_records(snapshots.filter(col("run_stamp") == stamp))
    )
    return scores.select(
        instant(now).alias("as_of"),
        "user_id",
        lit("live" if stamp is None else "cache").alias("source"),
        lit(stamp).cast("string").alias("run_stamp"),
        "dropout_probability",
        "risk_level",
    )
