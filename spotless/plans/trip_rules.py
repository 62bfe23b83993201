"""The reviewed cleaning rules for the trips table, in the order they run.

Fares and distances lose their sign errors first, then are clipped to plausible
maxima; impossible coordinates are cleared; missing fares become 0; rows without a
start time or with an end not after the start are dropped; negative tips lose
their sign. Each rule is a row of a rule table, like any reviewed rule.
"""

from __future__ import annotations

from spotless.operators.rules import Rule

TRIP_KEY = "record_id"

TRIP_RULES = [
    Rule("abs_fare", "non_negative", ("fare",), {}, "abs", {}, 1, "trips"),
    Rule("abs_distance", "non_negative", ("distance_km",), {}, "abs", {}, 2, "trips"),
    Rule("clip_fare", "range", ("fare",), {"hi": 200}, "clip", {}, 3, "trips"),
    Rule("clip_distance", "range", ("distance_km",), {"hi": 150}, "clip", {}, 4, "trips"),
    Rule("null_lat", "range", ("pickup_lat",), {"lo": -90, "hi": 90}, "null_value", {}, 5, "trips"),
    Rule("null_lon", "range", ("pickup_lon",), {"lo": -180, "hi": 180}, "null_value", {}, 6, "trips"),
    Rule("fill_fare", "not_null", ("fare",), {}, "fill_constant", {"value": 0}, 7, "trips"),
    Rule("drop_no_start", "not_null", ("start_time",), {}, "drop", {}, 8, "trips"),
    Rule("drop_bad_order", "order", ("start_time", "end_time"), {"strict": True}, "drop", {}, 9, "trips"),
    Rule("abs_tip", "non_negative", ("tip_amount",), {}, "abs", {}, 10, "trips"),
]

# Checks re-run after cleaning to measure what it removed: (name, rule).
VERIFY_CHECKS = [
    Rule("fare_non_negative", "non_negative", ("fare",)),
    Rule("fare_max_200", "range", ("fare",), {"hi": 200}),
    Rule("distance_non_negative", "non_negative", ("distance_km",)),
    Rule("distance_max_150", "range", ("distance_km",), {"hi": 150}),
    Rule("lat_range", "range", ("pickup_lat",), {"lo": -90, "hi": 90}),
    Rule("lon_range", "range", ("pickup_lon",), {"lo": -180, "hi": 180}),
    Rule("fare_present", "not_null", ("fare",)),
    Rule("start_before_end", "order", ("start_time", "end_time"), {"strict": True}),
    Rule("tip_non_negative", "non_negative", ("tip_amount",)),
]
