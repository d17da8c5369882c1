"""Column literals for nested constants, such as rule tables."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of `data_type`, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
