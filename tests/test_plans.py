"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from tests.builders import event, create_events_df, goal
from touchline.operators.score import running_score
from touchline.plans.catalog import all_queries
from touchline.session import SLICE_ROWS_KEY

QUERIES = all_queries()

EXPECTED_SHUFFLES = {
    "shot_alerts": 0,
    "pass_commentary": 0,
    "encode_event_records": 0,
    "match_score": 1,
    "running_score": 1,
    "pressure_alerts": 1,
    "possession_chains": 1,
    "counter_attacks": 1,
    "event_quality_report": 1,
}


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name):
        QUERIES[name](spark, f"{data_root}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_no_unnecessary_shuffles(plan_of, name):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE))
        == EXPECTED_SHUFFLES[name]
    )


@pytest.mark.parametrize(
    "name", ["pressure_alerts", "possession_chains", "match_timeline"]
)
def test_skewed_match_is_not_partitioned_by_match_id_alone(configure, plan_of, name):
    configure({SLICE_ROWS_KEY: 100})
    assert_no_partition_bottleneck(plan_of(name))


def test_running_score_slices_only_matches_with_many_goals(spark, configure, capsys):
    configure({SLICE_ROWS_KEY: 100})
    running_score(create_events_df(spark, [goal()] * 400)).explain("formatted")
    assert_no_partition_bottleneck(capsys.readouterr().out)
    running_score(create_events_df(spark, [goal(), *[event()] * 400])).explain(
        "formatted"
    )
    assert "_slice" not in capsys.readouterr().out


def assert_no_partition_bottleneck(plan):
    assert re.search(r"hashpartitioning\(match_id#\d+, _slice#", plan)
    assert not re.search(
        r"hashpartitioning\(match_id#\d+, \d+\)|SinglePartition|NestedLoop|Cartesian",
        plan,
    )


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(plan_of):
    plan = plan_of("shot_alerts")
    assert "EqualTo(event_type.name,SHOT)" in plan
    assert "end_loc:struct<time:double>" in plan and "from_player" not in plan


def test_records_are_decoded_once_without_python_udfs(plan_of):
    plan = plan_of("topic_health")
    assert sum("from_json" in node for node in plan.split("\n\n")) == 1
    assert not re.search("Python|Arrow|Pandas", plan)
