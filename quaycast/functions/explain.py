"""Plain-text explanation of a forecast as a ``map<string,string>`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaycast.functions.text import format_1dp
from quaycast.functions.tiers import delay_severity, recommended_action

#: Sentence per risk tier, used in the risk assessment text.
RISK_TEXT = {
    "Low": "the band is narrow enough to act on directly",
    "Medium": "weigh the forecast against other operating signals",
    "High": "treat the forecast with caution",
    "Very High": "the forecast is unreliable; collect more information first",
}

#: Sentence per action code, used in the recommended-action text.
ACTION_TEXT = {
    "monitor": "Keep the current plan and monitor.",
    "minor_adjustment": "Make a small resource adjustment to absorb the delay.",
    "increase_resources": "Raise the resource allocation or shift the schedule ahead of time.",
    "intervene": "Intervene now: add resources and review the operating plan.",
}


def one_decimal(x) -> Column:
    """Number as text with one decimal, rounded as Python's ``'{:.1f}'`` rounds it."""
    return format_1dp(x)


def _lookup(table: dict, key: Column, default: str) -> Column:
    m = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.coalesce(F.element_at(m, key), F.lit(default))


def explain_prediction(prediction, lower, upper, risk) -> Column:
    """Map with ``prediction_summary``, ``risk_assessment`` and ``recommended_action`` texts."""
    p, lo, hi, r = (F.col(x) if isinstance(x, str) else x for x in (prediction, lower, upper, risk))
    summary = F.format_string("Forecast delay %s min (%s severity), expected between %s and %s min.",
                              one_decimal(p), delay_severity(p), one_decimal(lo), one_decimal(hi))
    assessment = F.format_string("Risk tier %s over a %s min band: %s.", r, one_decimal(hi - lo),
                                 _lookup(RISK_TEXT, r, "unrecognised risk tier"))
    action = recommended_action(p, r)
    action_text = F.concat(_lookup(ACTION_TEXT, action, ""), F.lit(" (action: "), action, F.lit(")"))
    return F.create_map(F.lit("prediction_summary"), summary,
                        F.lit("risk_assessment"), assessment,
                        F.lit("recommended_action"), action_text)
