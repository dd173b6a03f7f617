"""Tests for physical plan properties that matter on a large cluster."""

import re

import pytest

from quadlake.actions import create_small_df
from quadlake.jobs.person import PersonJob
from quadlake.operators.courses import flatten_pages, filter_to_active_terms
from quadlake.operators.feed import load_changed_documents, read_records
from quadlake.operators.lookups import extract_request_entries
from quadlake.plans import catalog
from quadlake.sources.tables import Inputs
from tests.helpers import assert_same_rows, get_physical_plan
from tests.odd_inputs import RUN_DATES


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_physical_plan(catalog()[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name, shuffles, python_passes",
    [
        ("project_paths", 0, 1),
        ("filter_meaningful", 0, 1),
        ("latest_per_key", 1, 0),
        ("history_validity_intervals", 1, 0),
        ("shred_student_semesters", 1, 1),
        ("check_term_constraints", 1, 1),
        ("select_active_periods", 1, 1),
        ("effective_policy_paths", 1, 0),
        ("roster_changes", 1, 1),
        ("flatten_courses", 1, 2),
        ("version_diff", 1, 1),
        ("service_change_feed", 1, 1),
        ("classify_population", 2, 1),
        ("sensitive_field_scan", 2, 1),
        ("route_by_lookup", 3, 2),
    ],
)
def test_shuffle_and_python_udf_pass_counts(plan, name, shuffles, python_passes):
    plan_text = plan(name)
    assert plan_text.count("Exchange hashpartitioning") == shuffles
    assert plan_text.count("ArrowEvalPython") == python_passes
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan_text
    )


def test_latest_per_key_uses_partial_aggregation(plan):
    assert "partial_max_by" in plan("latest_per_key")


def test_document_column_is_pruned_when_only_timestamps_are_needed(plan):
    for name in ("history_validity_intervals", "vanished_persons", "roster_as_of_join"):
        assert "person_data" not in plan(name)


def get_shuffled_columns(df):
    """Return the names of all columns that are shuffled in the physical plan."""

    def iter_exchange_columns(node):
        if node.nodeName() == "Exchange":
            yield from node.schema().fieldNames()
        for i in range(node.children().size()):
            yield from iter_exchange_columns(node.children().apply(i))

    return set(
        iter_exchange_columns(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_no_unredacted_text_is_shuffled(request, sample_dir, session):
    lines_df = Inputs(request.getfixturevalue(session), sample_dir).read("person_lines")
    change_kinds_df = lines_df.selectExpr(
        "line_id", "if(line_id % 9 = 0, 'new', 'unchanged') AS change_kind"
    )
    changed_df = load_changed_documents(lines_df, change_kinds_df)
    assert get_shuffled_columns(changed_df) & {"line_id", "line_text"} == {"line_id"}
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(changed_df))


def test_detects_duplicates_and_failed_batches_without_shuffling_documents(
    spark, sample_dir
):
    records_df = read_records(Inputs(spark, sample_dir).read("person_lines"))
    assert not get_shuffled_columns(records_df) & {"line_text", "person_data"}


def test_numbered_history_flags_current_version_without_join(spark, sample_dir):
    layers = PersonJob(Inputs(spark, sample_dir)).layers
    history_df = layers.numbered_history()
    assert get_physical_plan(history_df).count(
        "Exchange"
    ) == 1 and "Join" not in get_physical_plan(history_df)
    assert_same_rows(
        history_df.filter("is_current").select("person_id", "version_no"),
        layers.store.read("history").groupBy("person_id").count(),
    )


def test_courses_are_built_after_response_deduplication(spark, sample_dir):
    courses_df = flatten_pages(Inputs(spark, sample_dir).read("course_responses"))
    assert "ArrowEvalPython" in get_physical_plan(courses_df).partition("Aggregate")[0]


def test_lookup_body_is_scanned_and_parsed_once(spark, sample_dir):
    plan_text = get_physical_plan(
        extract_request_entries(Inputs(spark, sample_dir).read("lookup_responses"))
    )
    assert plan_text.count("FileScan") == plan_text.count("ArrowEvalPython") == 1
    assert not re.search("from_json|RLIKE", plan_text)


def test_active_term_filter_is_pushed_down(spark, sample_dir):
    terms_df = create_small_df(
        spark, [(RUN_DATES[0], "2258")], "run_date date, strm string"
    )
    pages_df = filter_to_active_terms(
        Inputs(spark, sample_dir).read("course_responses"), terms_df
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*EqualTo\(strm,2258\)", get_physical_plan(pages_df)
    )


def test_service_scan_uses_partition_pruning(plan):
    assert re.search(r"PartitionFilters: \[[^\]]*service", plan("scan_service"))


def test_run_date_filter_is_pushed_down(spark, sample_dir):
    lines_df = Inputs(spark, sample_dir).read("person_lines", RUN_DATES[:2])
    assert "PushedFilters: [In(run_date" in get_physical_plan(lines_df)
