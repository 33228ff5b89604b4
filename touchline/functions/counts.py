"""Count metrics shared across reports: events, passes, carries, shots, goals, cards and zone actions."""

from pyspark.sql import Column
from pyspark.sql.functions import count_if, lit

from touchline.functions.events import is_goal, is_type
from touchline.functions.pitch import in_attacking_third, is_action
from touchline.rules import DEFAULT_RULE, PressureRule

_EVENT_TYPE_BY_METRIC = {
    "passes": "PASS",
    "carries": "CARRY",
    "shots": "SHOT",
    "cards": "CARD",
}


def event_flags(*metrics: str, rule: PressureRule = DEFAULT_RULE) -> list[Column]:
    """Return one boolean column per metric, indicating whether the event counts toward it."""
    flags = {
        "events": lit(True),
        "goals": is_goal(),
        "zone_actions": is_action(rule) & in_attacking_third(rule),
        **{
            metric: is_type(type_name)
            for metric, type_name in _EVENT_TYPE_BY_METRIC.items()
        },
    }
    return [flags[metric].alias(metric) for metric in metrics]


def count_flags(*flag_cols: str) -> list[Column]:
    """Return one aggregate per flag column, counting the rows where it is true."""
    return [count_if(name).alias(name) for name in flag_cols]
