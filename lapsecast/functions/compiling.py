"""Code generation workarounds for large expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def isolate_codegen(column: Column) -> Column:
    """Return `column` with the same value, but exclude its projection from whole-stage code generation.

    Whole-stage codegen can inline a large projection into a method that exceeds the JVM's JIT size limit, slowing
    the entire stage. Adding a higher-order function makes Spark compile the projection separately, as many small
    methods. That function's arguments are interpreted, so it goes in the condition instead of wrapping `column`.
    """
    return when(expr("exists(array(true), always -> always)"), column)
