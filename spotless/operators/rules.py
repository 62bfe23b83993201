"""The rule record: a check on columns, an optional fix, and the step it runs at.

Rules are data. A rule table (one row per rule) is the unit that is proposed,
scored, reviewed, saved and replayed; the engine turns each row into column
expressions from a fixed set of checks and fixes, never evaluating rule text as
code. Rule tables grow with the number of rules, not rows, so they are the only
tables (with bounded previews) brought to the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

CHECKS = (
    "not_null",
    "non_negative",
    "range",
    "unique",
    "monotonic",
    "order",
    "format",
    "allowed",
    "dependency",
)

# Checks whose verdict for a row depends on other rows.
CROSS_ROW_CHECKS = ("unique", "monotonic", "dependency")

FIXES = (
    "abs",
    "clip",
    "null_value",
    "fill_constant",
    "fill_mean",
    "fill_median",
    "fill_mode",
    "drop",
    "swap",
    "standardize_text",
    "standardize_dates",
    "coerce",
    "dedupe",
)

# Fixes whose new value for a row depends on other rows.
CROSS_ROW_FIXES = ("fill_mean", "fill_median", "fill_mode", "dedupe")


@dataclass
class Rule:
    """One cleaning rule. ``params`` configure the check, ``fix_params`` the fix."""

    name: str
    check: str
    columns: tuple[str, ...]
    params: dict[str, Any] = field(default_factory=dict)
    fix: str | None = None
    fix_params: dict[str, Any] = field(default_factory=dict)
    step: int = 0
    table: str | None = None

    @property
    def row_local(self) -> bool:
        return self.check not in CROSS_ROW_CHECKS and (self.fix or "") not in CROSS_ROW_FIXES

    def to_row(self) -> dict[str, Any]:
        return {
            "rule": self.name,
            "target_table": self.table,
            "check_name": self.check,
            "rule_columns": list(self.columns),
            "params": canonical_json(self.params),
            "fix": self.fix,
            "fix_params": canonical_json(self.fix_params) if self.fix_params is not None else None,
            "step": self.step,
        }


def _canon(v: Any) -> Any:
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canon(x) for x in v]
    return v


def canonical_json(obj: Any) -> str | None:
    """Sorted keys, no spaces, integral numbers without a fraction."""
    if obj is None:
        return None
    return json.dumps(_canon(obj), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parse_params(text: str | None) -> dict[str, Any]:
    """Parse a JSON parameter text; empty or unparsable text gives no parameters."""
    if text is None or not text.strip():
        return {}
    try:
        v = json.loads(text)
    except ValueError:
        return {}
    return v if isinstance(v, dict) else {}


def rules_from_table(table: DataFrame, name_col: str | None = None) -> list[Rule]:
    """Bring a rule table (one row per rule) to the driver as ``Rule`` records.

    Expected columns: check_name, rule_columns, params, fix, fix_params, step and
    optionally target_table and a name column. Rows come back in step order.
    """
    cols = table.columns
    rows = table.collect()
    out = []
    for i, r in enumerate(rows):
        d = r.asDict()
        name = d.get(name_col) if name_col else None
        if not name:
            name = d.get("rule") or f"{d['check_name']}_{'_'.join(d['rule_columns'])}_{i}"
        out.append(
            Rule(
                name=name,
                check=d["check_name"],
                columns=tuple(d["rule_columns"]),
                params=parse_params(d.get("params")),
                fix=d.get("fix"),
                fix_params=parse_params(d.get("fix_params")),
                step=int(d.get("step") or 0),
                table=d.get("target_table") if "target_table" in cols else None,
            )
        )
    return sorted(out, key=lambda r: (r.step, r.name))
