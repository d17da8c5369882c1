"""Parse published prediction records, which may be truncated, have missing fields or contain wrong types.

Spark's typed JSON parser silently coerces numbers to strings and fails to recover after some type errors. To avoid
this, a space is inserted after every opening quote and all fields are read as strings: JSON strings then start with
that space, while other values keep their raw JSON text. Parsing cannot fail on a field's value, so whether a record
is readable never depends on which fields are requested, and a malformed record never fails a job.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    replace,
)

from lapsecast.operators.skew import repartition_if_small
from lapsecast.storage.snapshots import SnapshotStore

FACTOR_FIELDS = {
    "feature": "string",
    "value": "double",
    "threshold": "double",
    "severity": "double",
    "message": "string",
}

# A dict value represents an array of structs with those fields.
RECORD_FIELDS = {
    "name": "string",
    "email": "string",
    "dropout_probability": "double",
    "risk_level": "string",
    "top_risk_factors": FACTOR_FIELDS,
    "days_since_last_activity": "bigint",
    "total_quizzes": "bigint",
    "words_mastered": "bigint",
    "current_streak": "bigint",
    "has_subscription": "boolean",
    "recommendation": "string",
}

# SQL predicate templates that check whether a value, read as a string, has the JSON type matching its declared type.
_TYPE_CHECK_SQL = {
    "string": "startswith({0}, ' ')",
    "boolean": "{0} IN ('true', 'false')",
    "bigint": "{0} RLIKE '^-?[0-9]+$'",
    "double": "left({0}, 1) NOT IN (' ', 't', 'f', '[', '{{')",
    "array": "startswith({0}, '[')",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _string_schema(field_names: Iterable[str]) -> str:
    """Build a DDL schema that reads the fields as strings. JSON keys are quoted too, so each has a leading space."""
    return ", ".join(f"` {name}` string" for name in field_names)


def _type_check_sql(value_sql: str, data_type: str | dict) -> str:
    return _TYPE_CHECK_SQL[data_type if isinstance(data_type, str) else "array"].format(
        value_sql
    )


def _cast_sql(value_sql: str, data_type: str | dict) -> str:
    """Build SQL that casts a value to `data_type`, or null if it is missing, null, mistyped or out of range."""
    if isinstance(data_type, dict):
        parse_entry_sql = f"entry -> IF(startswith(entry, '{{'), from_json(entry, '{_string_schema(data_type)}'), NULL)"
        fields_sql = ", ".join(
            f"{_cast_sql(f'entry.` {name}`', field_type)} AS {name}"
            for name, field_type in data_type.items()
        )
        cast_sql = f"transform(transform(from_json({value_sql}, 'array<string>'), {parse_entry_sql}), entry -> struct({fields_sql}))"
    else:
        cast_sql = (
            f"substring({value_sql}, 2)"
            if data_type == "string"
            else f"try_cast({value_sql} AS {data_type})"
        )
    return f"IF({_type_check_sql(value_sql, data_type)}, {cast_sql}, NULL)"


def parse_records(
    snapshots: DataFrame,
    fields: Iterable[str] = RECORD_FIELDS,
    factor_fields: Iterable[str] = FACTOR_FIELDS,
) -> DataFrame:
    """Parse `fields` from record_json and add two flags: `readable` (exactly one well-formed JSON object) and
    `well_typed` (all requested fields have the expected JSON type). For duplicate keys, the last value is used.
    """
    field_types = RECORD_FIELDS | {
        "top_risk_factors": {name: FACTOR_FIELDS[name] for name in factor_fields}
    }
    # A space after a closing quote is harmless, so only escaped quotes need it removed.
    padded_json = replace(
        replace("record_json", lit('"'), lit('" ')), lit('\\" '), lit('\\"')
    )
    # The parser stops after the first value, so wrap the record in an array followed by a sentinel. Records cannot
    # spoof the envelope's keys, which have no leading space, so the record is a single value if the sentinel is second.
    envelope = concat(lit('{"listed":['), padded_json, lit(',{"ends":true}]}'))
    schema = (
        f"listed array<struct<ends boolean, {_string_schema(fields)}>>, damage string"
    )
    # Use a generator so the JSON is parsed once; a plain column would be re-evaluated in every filter on a field.
    parsed = inline(array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)))
    field_refs = {name: f"record.` {name}`" for name in fields}
    well_typed_sql = " AND ".join(
        _type_check_sql(value_sql, field_types[name])
        for name, value_sql in field_refs.items()
    )
    return (
        repartition_if_small(snapshots, "user_id")
        .select("*", parsed)
        .selectExpr(
            "*", "IF(damage IS NULL AND get(listed, 1).ends, listed[0], NULL) AS record"
        )
        .selectExpr(
            "* EXCEPT (listed, damage, record)",
            "record IS NOT NULL AS readable",
            f"coalesce({well_typed_sql}, false) AS well_typed",
            *[
                f"{_cast_sql(value_sql, field_types[name])} AS {name}"
                for name, value_sql in field_refs.items()
            ],
        )
    )


def is_usable() -> Column:
    """Return whether a parsed record can be served. Only the probability and risk level must be non-null."""
    return col("dropout_probability").isNotNull() & col("risk_level").isNotNull()


def usable_records(
    snapshots: DataFrame, *fields: str, factor_fields: Iterable[str] = FACTOR_FIELDS
) -> DataFrame:
    """run_stamp, user_id, dropout_probability, risk_level and the given fields of the records that can be served."""
    fields = dict.fromkeys(["dropout_probability", "risk_level", *fields])
    return (
        parse_records(snapshots, fields, factor_fields)
        .filter(is_usable())
        .select("run_stamp", "user_id", *fields)
    )


def validate_records(snapshots: DataFrame) -> DataFrame:
    """Add `problem`: 'unreadable', 'bad_field' or null. Valid rows get typed fields; invalid rows keep the raw JSON."""
    any_factor_field_null = " OR ".join(
        f"factor.{name} IS NULL" for name in FACTOR_FIELDS
    )
    problem_sql = f"""CASE WHEN NOT readable THEN 'unreadable'
                       WHEN NOT well_typed OR exists(top_risk_factors, factor -> {any_factor_field_null})
                       THEN 'bad_field' END"""
    return (
        parse_records(snapshots)
        .withColumn("problem", expr(problem_sql))
        .selectExpr(
            "run_stamp",
            "user_id",
            "problem",
            "IF(problem IS NULL, NULL, record_json) AS record_json",
            *[f"IF(problem IS NULL, {name}, NULL) AS {name}" for name in RECORD_FIELDS],
        )
    )


def write_validated_records(
    snapshots: DataFrame, store: SnapshotStore, snapshot_name: str
) -> DataFrame:
    """Publish valid records to `status=sound` and invalid ones to `status=quarantined`, each partitioned by run_stamp.

    The input is parsed only once. Returns all records, read back from storage.
    """
    validated_df = validate_records(snapshots).withColumn(
        "status", expr("IF(problem IS NULL, 'sound', 'quarantined')")
    )
    with store.publishing(snapshot_name) as draft:
        validated_df.write.partitionBy("status", "run_stamp").parquet(draft.path)
    return store.spark.read.schema(validated_df.schema).parquet(draft.path)
