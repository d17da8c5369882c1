"""Read source tables from files, a catalog or a database and conform them to their declared schemas."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampType

from lapsecast.functions.times import to_naive_utc
from lapsecast.operators.small import create_local_df
from lapsecast.session import parallel_map
from lapsecast.sources.schemas import TABLE_SCHEMAS


def conform_to_schema(
    df: DataFrame, schema: StructType | str, description: str
) -> DataFrame:
    """Select exactly the columns and types in `schema`. Missing columns raise ValueError instead of being null-filled.

    Timezone-aware timestamps become naive UTC, dates widen to midnight timestamps, and other types are cast.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in target_schema.names if name not in actual_types]
    if missing:
        raise ValueError(f"{description} lacks the columns {', '.join(missing)}")

    def cast_column(name, data_type):
        if actual_types[name] == data_type:
            return name
        column = (
            to_naive_utc(col(name))
            if actual_types[name] == TimestampType()
            else col(name)
        )
        return column.cast(data_type).alias(name)

    if list(actual_types.items()) == [
        (field.name, field.dataType) for field in target_schema
    ]:
        return df
    return df.select(
        *[cast_column(field.name, field.dataType) for field in target_schema]
    )


class Warehouse:
    """Source tables accessed by name. `load` reads a table in its stored schema and is called at most once per table."""

    def __init__(self, spark: SparkSession, load: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = load
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(
        cls, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> "Warehouse":
        """Read tables from `<root>/<name>.<format>`, each a file or directory in a self-describing format."""
        return cls(
            spark,
            lambda name: spark.read.format(file_format).load(
                f"{root}/{name}.{file_format}"
            ),
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, namespace: str) -> "Warehouse":
        """Read tables or views from a database in the session's catalog."""
        return cls(spark, lambda name: spark.table(f"{namespace}.{name}"))

    @classmethod
    def over_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        partitions: int,
        properties: Mapping[str, str] | None = None,
    ) -> "Warehouse":
        """Read each table over `partitions` JDBC connections, range-partitioned on its first bigint column."""
        properties = {"preferTimestampNTZ": "true", **(properties or {})}

        def load(name: str) -> DataFrame:
            key = next(
                f.name
                for f in StructType.fromDDL(TABLE_SCHEMAS[name])
                if f.dataType.typeName() == "long"
            )
            bounds_query = (
                f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {name}) span"
            )
            min_key, max_key = spark.read.jdbc(
                url, bounds_query, properties=properties
            ).first()
            df = spark.read.jdbc(
                url,
                name,
                key,
                min_key or 0,
                (max_key or 0) + 1,
                partitions,
                properties=properties,
            )
            return df.toDF(*map(str.lower, df.columns))

        return cls(spark, load)

    def without(self, *excluded: str) -> "Warehouse":
        """Return a warehouse that reads the given tables as empty, e.g. `subscriptions` when billing isn't loaded."""
        return Warehouse(
            self.spark,
            lambda name: (
                create_local_df(self.spark, [], TABLE_SCHEMAS[name])
                if name in excluded
                else self[name]
            ),
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(
                self._load(name), TABLE_SCHEMAS[name], f"Table {name}"
            )
        return self._opened[name]

    def open_all(self, names: Iterable[str]) -> list[DataFrame]:
        """Load several tables, listing their files and validating their schemas in parallel."""
        return parallel_map(self.spark, self.__getitem__, names)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a single Parquet source table."""
    return Warehouse.in_folder(spark, root)[name]


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several Parquet source tables and return them in the order given."""
    return Warehouse.in_folder(spark, root).open_all(names)
