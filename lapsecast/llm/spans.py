"""Column expressions on arrays of spans, which are structs with a `start` and an exclusive `end`."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    array_sort,
    arrays_zip,
    concat,
    decode,
    encode,
    flatten,
    length,
    lit,
    make_valid_utf8,
    size,
    substring,
    transform,
    when,
    zip_with,
)

# Spark locates a code point in UTF-8 by scanning from the start of the string; UTF-32 allows direct byte offsets.
_FIXED_WIDTH, _BYTES_PER_POINT = "UTF-32", 4


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""
    starts = array_sort(spans["start"])
    ends = array_sort(spans["end"])
    # With starts and ends sorted independently, there is a gap wherever an end is less than the next start.
    boundaries = arrays_zip(
        array_prepend(ends, -1).alias("closed"), starts.alias("opened")
    )
    gaps = F.filter(
        boundaries,
        lambda boundary: boundary["opened"].isNull()
        | (boundary["closed"] < boundary["opened"]),
    )
    merged_spans = arrays_zip(
        gaps["opened"].alias("start"), array_remove(gaps["closed"], -1).alias("end")
    )
    return F.filter(merged_spans, lambda span: span["start"].isNotNull())


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span."""
    return aggregate(
        merged(spans),
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each merged span of code points in `text` with `replacement`, in linear time."""
    merged_spans = merged(spans)
    valid_text = make_valid_utf8(text)
    starts = array_prepend(merged_spans["end"], 0)
    ends = array_append(merged_spans["start"], length(valid_text))

    def extract_segments(encoded: Column) -> Column:
        def decode_segment(start: Column, end: Column) -> Column:
            segment_bytes = substring(
                encoded, start * _BYTES_PER_POINT + 1, (end - start) * _BYTES_PER_POINT
            )
            # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment_bytes), _FIXED_WIDTH)

        return zip_with(starts, ends, decode_segment)

    # Bind the encoded text to a lambda argument so that it is encoded once rather than once per segment.
    retained_segments = flatten(
        transform(array(encode(valid_text, _FIXED_WIDTH)), extract_segments)
    )
    return when(size(spans) > 0, array_join(retained_segments, replacement)).otherwise(
        text
    )
