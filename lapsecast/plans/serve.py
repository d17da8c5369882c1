"""Serving job: process pending requests, persist the responses and log every prediction served."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsecast.functions.times import instant
from lapsecast.operators.reshape import union_all
from lapsecast.plans.daily import load_serving_model
from lapsecast.serving.desk import CachedRequestHandler, LiveDesk
from lapsecast.serving.log import PredictionLog, servings_of
from lapsecast.serving.prepared import PreparedRuns
from lapsecast.serving.published import ServingRuns, RunSource
from lapsecast.serving.requests import (
    PREDICTION_ENDPOINTS,
    route_lookups,
    route_pages,
    route_summaries,
)
from lapsecast.session import materialize, scratch_scope, run_concurrently
from lapsecast.sources.datasets import extract
from lapsecast.sources.warehouse import Warehouse
from lapsecast.storage.snapshots import Snapshot
from lapsecast.storage.workspace import Workspace

# Maps each table in a response batch to its (request router, cached handler, live handler).
REQUEST_HANDLERS = {
    "lookups": (route_lookups, CachedRequestHandler.lookups, LiveDesk.lookups),
    "pages": (route_pages, CachedRequestHandler.pages, LiveDesk.pages),
    "summaries": (route_summaries, CachedRequestHandler.summaries, LiveDesk.summaries),
}


def get_prediction_log(workspace: Workspace) -> PredictionLog:
    """Return the workspace's log of served predictions."""
    return PredictionLog(workspace.spark, workspace.path("prediction_log"))


def get_run_source(workspace: Workspace) -> RunSource:
    """Return a source for the workspace's published runs. Runs that are not yet prepared are prepared on first use."""
    return partial(
        PreparedRuns.in_folder, workspace.prepared, published=workspace.predictions
    )


def read_responses(workspace: Workspace, batch: Snapshot, kind: str) -> DataFrame:
    """Read a batch's responses for `kind`, which is a key of `REQUEST_HANDLERS`."""
    return workspace.spark.read.parquet(f"{batch.path}/{kind}")


def _filter_unanswered(
    requests: DataFrame, workspace: Workspace, since: datetime
) -> DataFrame:
    in_time_range = col("requested_at") >= instant(since)
    requests = requests.filter(
        col("endpoint").isin(*PREDICTION_ENDPOINTS) & in_time_range
    )
    processed_paths = [f"{batch.path}/requests" for batch in workspace.answers.all()]
    if not processed_paths:
        return requests
    return requests.join(
        workspace.spark.read.parquet(*processed_paths).filter(in_time_range),
        "request_id",
        "left_anti",
    )


def _process_requests(
    requests: DataFrame,
    published: ServingRuns,
    warehouse: Warehouse,
    workspace: Workspace,
) -> Snapshot:
    cached_handler = CachedRequestHandler(requests, published)
    live_handler = LiveDesk(
        requests,
        published,
        extract(warehouse),
        load_serving_model(warehouse, workspace),
    ).rescored_jointly()
    last_batch = workspace.answers.find()
    draft = workspace.answers.begin(
        f"{int(last_batch.name) + 1 if last_batch else 0:010d}"
    )

    def write_responses(*kinds: str) -> None:
        for kind in kinds:
            route, handle_cached, handle_live = REQUEST_HANDLERS[kind]
            live_responses = (
                []
                if live_handler.waiting(route).isEmpty()
                else [handle_live(live_handler)]
            )
            union_all([handle_cached(cached_handler), *live_responses]).write.parquet(
                f"{draft.path}/{kind}"
            )

    requests.write.parquet(f"{draft.path}/requests")
    # Pages and summaries run in the same thread because they share one rescoring of all students.
    run_concurrently(
        workspace.spark,
        partial(write_responses, "lookups"),
        partial(write_responses, "pages", "summaries"),
    )
    return workspace.answers.commit(draft)


def _log(workspace: Workspace, batch: Snapshot) -> None:
    responses = [
        read_responses(workspace, batch, kind) for kind in ("lookups", "pages")
    ]
    get_prediction_log(workspace).append(
        servings_of(*responses), f"answers{batch.name}"
    )


def serve(
    warehouse: Warehouse,
    workspace: Workspace,
    runs: RunSource | None = None,
    since: datetime = datetime.min,
) -> Snapshot | None:
    """Process pending requests made at or after `since` and return the response batch, or None if there are none.

    `runs` defaults to the workspace's prepared runs. Cached predictions are logged under the model that produced
    their run, and live predictions under the champion. Logging is idempotent and reads from the committed
    responses, so an interrupted job can be rerun without creating duplicate log entries.
    """
    runs = runs or get_run_source(workspace)
    with scratch_scope(workspace.spark):
        if last_batch := workspace.answers.find():
            _log(workspace, last_batch)
        requests = materialize(
            _filter_unanswered(warehouse["api_requests"], workspace, since)
        )
        if requests.isEmpty():
            return None
        batch = _process_requests(requests, runs(requests), warehouse, workspace)
        _log(workspace, batch)
        return batch
