"""Build responses for a table of requests, using published runs while fresh and falling back to live scoring."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, when

from lapsecast.features.matrix import SharedTotals
from lapsecast.models.registry import ServingModel
from lapsecast.operators.reshape import union_all
from lapsecast.serving.live import LiveRescorer, get_distinct_lookup_keys, score_lookups
from lapsecast.serving.log import LOGGED_FIELDS
from lapsecast.serving.published import ServingRuns
from lapsecast.serving.records import RECORD_FIELDS
from lapsecast.serving.requests import (
    answer_lookups,
    answer_summaries,
    slice_pages,
    page_count_columns,
    route_lookups,
    route_pages,
    route_summaries,
)
from lapsecast.sources.datasets import RawData

_LIST_COLUMNS = {
    "user_ids": "user_id",
    "probabilities": "dropout_probability",
    "risk_levels": "risk_level",
    "names": "name",
}


def build_cached_responses(requests: DataFrame, runs: ServingRuns) -> DataFrame:
    """Return one row per lookup, page and summary request with its `kind`, `outcome`, matched run and cached response.
    Students are returned as parallel arrays; columns that do not apply to a kind or outcome are null.
    """
    lookups = answer_lookups(
        requests, runs.records_for(requests, ["name"]), runs.timeline
    )
    pages = slice_pages(requests, runs.page_lists(["name"]), runs.timeline)
    summaries = answer_summaries(requests, runs.summaries(), runs.timeline).drop(
        "requested_at", "n_unusable"
    )

    def common_columns(kind: str) -> list:
        return ["request_id", lit(kind).alias("kind"), "outcome", "run_stamp"]

    lookup_columns = [
        when(col("outcome") == "found", array(field)).alias(name)
        for name, field in _LIST_COLUMNS.items()
    ]
    page_columns = [
        col("page")[field].alias(name) for name, field in _LIST_COLUMNS.items()
    ]
    return union_all(
        [
            pages.select(*common_columns("page"), *page_columns, *page_count_columns()),
            lookups.select(*common_columns("lookup"), *lookup_columns),
            summaries.withColumn("kind", lit("summary")),
        ]
    )


@dataclass(frozen=True)
class CachedRequestHandler:
    """Serves requests that need no rescoring. Responses carry `source` and `model_version`, null if invalid."""

    requests: DataFrame
    published: ServingRuns

    def _signed(self, responses: DataFrame) -> DataFrame:
        source = when(col("outcome") != "invalid", "cache")
        provenance_columns = {
            "source": source,
            "model_version": self.published.model_version(),
        }
        return (
            responses.filter("outcome != 'live'")
            .withColumns(provenance_columns)
            .drop("outcome", "run_stamp")
        )

    def lookups(self, fields: Iterable[str] = RECORD_FIELDS) -> DataFrame:
        """Return single-student responses with a `found` flag and the given record fields."""
        records = self.published.records_for(self.requests, fields)
        responses = answer_lookups(self.requests, records, self.published.timeline)
        return self._signed(responses.withColumn("found", col("outcome") == "found"))

    def pages(self, fields: Iterable[str] = LOGGED_FIELDS) -> DataFrame:
        """Return page responses, each with a `page` of records containing the given fields."""
        return self._signed(
            slice_pages(
                self.requests,
                self.published.page_lists(fields),
                self.published.timeline,
            )
        )

    def summaries(self) -> DataFrame:
        """Return summary responses, each for the run that was current at request time."""
        return self._signed(
            answer_summaries(
                self.requests, self.published.summaries(), self.published.timeline
            )
        )


@dataclass(frozen=True)
class LiveDesk:
    """Serves the remaining requests from features as of request time, in the same format as cached responses."""

    requests: DataFrame
    published: ServingRuns
    raw: RawData
    serving: ServingModel
    joint_rescoring: LiveRescorer | None = None

    def waiting(self, route_fn: Callable[..., DataFrame]) -> DataFrame:
        """Return the requests selected by `route_fn` that need rescoring."""
        return route_fn(self.requests, self.published.timeline).filter(
            "outcome = 'live'"
        )

    def _signed(self, responses: DataFrame) -> DataFrame:
        return responses.withColumns(
            {"source": lit("live"), "model_version": lit(self.serving.model_version)}
        )

    def _waiting_for_everyone(self) -> DataFrame:
        return union_all(map(self.waiting, (route_pages, route_summaries)))

    @cached_property
    def _rescoring(self) -> LiveRescorer:
        return self.joint_rescoring or LiveRescorer(
            self._waiting_for_everyone(), self.raw, self.serving.model
        )

    def rescored_jointly(self) -> "LiveDesk":
        """Return a handler that shares one scan between lookups and pages or summaries, for callers that need both."""
        lookups = self.waiting(route_lookups)
        population_requests = self._waiting_for_everyone()
        if population_requests.isEmpty() or lookups.isEmpty():
            return self
        shared_totals = SharedTotals(get_distinct_lookup_keys(lookups))
        return replace(
            self,
            joint_rescoring=LiveRescorer(
                population_requests, self.raw, self.serving.model, shared_totals
            ),
        )

    def lookups(self) -> DataFrame:
        """Return single-student responses with a `found` flag and the full record."""
        shared_totals = self.joint_rescoring and self.joint_rescoring.shared
        return self._signed(
            score_lookups(
                self.waiting(route_lookups), self.raw, self.serving.model, shared_totals
            )
        )

    def pages(self) -> DataFrame:
        """Return page responses, each with a `page` of records."""
        return self._signed(self._rescoring.pages(self.waiting(route_pages)))

    def summaries(self) -> DataFrame:
        """Return summary responses covering all students."""
        return self._signed(self._rescoring.summaries(self.waiting(route_summaries)))
