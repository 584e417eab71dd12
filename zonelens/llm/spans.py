"""Half-open intervals within a text, represented as arrays of structs with `start` and `stop` fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, sort_array, struct, zip_with

from zonelens.functions.columns import let


def merge_spans(
    spans: Column, position: Callable[[Column], Column] = lambda endpoint: endpoint
) -> Column:
    """Merge overlapping or adjacent `spans`, comparing endpoints by `position`, and return them in sorted order.

    Starts and stops are sorted independently. A gap occurs wherever a start is greater than the previous stop.
    """

    def is_gap(stop: Column, start: Column) -> Column:
        return coalesce(position(stop) < position(start), lit(True))

    def merge(endpoints: Column) -> Column:
        starts = F.filter(
            endpoints.starts,
            lambda start, index: is_gap(get(endpoints.stops, index - 1), start),
        )
        stops = F.filter(
            endpoints.stops,
            lambda stop, index: is_gap(stop, get(endpoints.starts, index + 1)),
        )
        return zip_with(
            starts,
            stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    return let(
        struct(
            sort_array(spans.start).alias("starts"),
            sort_array(spans.stop).alias("stops"),
        ),
        merge,
    )
