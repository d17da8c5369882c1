"""Write copies of the source tables that exclude the rows of deleted accounts.

Rows are filtered before writing, so no output file ever contains a purged row. The source tables are not
modified; retire them once their readers have migrated to the copies.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from lapsecast.operators.skew import lookup_join
from lapsecast.operators.small import create_local_df
from lapsecast.session import parallel_map, materialize, scratch_scope
from lapsecast.sources.warehouse import Warehouse
from lapsecast.storage.snapshots import Snapshot, SnapshotStore

PERSONAL_TABLES = (
    "subscriptions",
    "study_streaks",
    "quiz_attempts",
    "word_progress",
    "writing_submissions",
    "audio_progress",
    "prediction_log",
    "prediction_snapshots",
    "api_requests",
)
REPORT_SCHEMA = """table_name string, n_before bigint, n_removed bigint, n_users_removed bigint,
                   n_after bigint, n_users_after bigint"""


def _purge_table(
    df: DataFrame, accounts: DataFrame, store: SnapshotStore, table_name: str
) -> Snapshot:
    # Find the small set of deleted users from the ID column alone, so the anti join avoids shuffling full rows.
    user_counts = df.filter("user_id IS NOT NULL").groupBy("user_id").count()
    deleted_users = materialize(user_counts.join(accounts, "user_id", "left_anti"))
    draft = store.begin(table_name)
    lookup_join(df, deleted_users, ["user_id"], "left_anti").select(
        *df.columns
    ).write.parquet(draft.path)

    purged_df = store.spark.read.schema(df.schema).parquet(draft.path)
    removed_counts = deleted_users.selectExpr(
        "coalesce(sum(count), 0) AS n_removed", "count(*) AS n_users_removed"
    ).first()
    remaining_counts = purged_df.agg(
        count("*").alias("n_after"), count_distinct("user_id").alias("n_users_after")
    ).first()
    draft.manifest = {
        "table_name": table_name,
        "n_before": df.count(),
        **removed_counts.asDict(),
        **remaining_counts.asDict(),
    }
    return store.commit(draft)


def purge_deleted_accounts(warehouse: Warehouse, root: str) -> DataFrame:
    """Copy each personal-data table to `root`, excluding users missing from `dim_users`, and report the counts.

    The report contains no user IDs. Rerunning an interrupted purge with the same `root` skips completed tables.
    """
    spark = warehouse.spark
    store = SnapshotStore(warehouse.spark, root, "table")
    accounts = warehouse["dim_users"].select("user_id")

    def purge_if_needed(table_name: str) -> dict:
        return (
            store.find(table_name)
            or _purge_table(warehouse[table_name], accounts, store, table_name)
        ).manifest

    with scratch_scope(spark):
        report = create_local_df(
            spark, parallel_map(spark, purge_if_needed, PERSONAL_TABLES), REPORT_SCHEMA
        )
    with SnapshotStore(spark, root, "report").publishing("counts") as draft:
        report.coalesce(1).write.json(draft.path)
    return report


def load_purged_warehouse(warehouse: Warehouse, root: str) -> Warehouse:
    """Return a warehouse that reads the committed purged copies under `root`, falling back to the source tables."""
    spark = warehouse.spark
    store = SnapshotStore(warehouse.spark, root, "table")

    def load_table(table_name: str) -> DataFrame:
        snapshot = store.find(table_name)
        return spark.read.parquet(snapshot.path) if snapshot else warehouse[table_name]

    return Warehouse(spark, load_table)
