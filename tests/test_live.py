from dataclasses import replace
from datetime import date

import pytest

from quadlake import cli
from quadlake.actions import create_small_df
from quadlake.jobs import fetching
from quadlake.jobs.fetching import ENDPOINTS
from quadlake.jobs.live import (
    LiveInputs,
    build_person_ledger,
    run_live,
    run_live_persons,
)
from quadlake.jobs.person import PersonJob
from quadlake.jobs.term import TermJob
from quadlake.jobs.updates import PERSON_UPDATES, update_persons, with_stored_state
from quadlake.plans.requests import request_reliability
from quadlake.sources.remote import Retry
from quadlake.storage.store import Store
from tests.campus_services import FAKE_SSN, SOURCES, make_campus_services
from tests.helpers import (
    assert_same_rows,
    list_files,
    dump_parquet_contents,
    write_inputs,
)

TODAY = date(2026, 1, 12)
FAST_RETRY_ENDPOINTS = {
    name: replace(endpoint, retry=Retry(2)) for name, endpoint in ENDPOINTS.items()
}


@pytest.fixture
def folders(tmp_path):
    return write_inputs(tmp_path / "settings", id_sources=SOURCES), f"{tmp_path}/lake"


def test_a_night_from_the_services_to_the_curated_tables_on_its_second_try(
    spark, folders, capsys
):
    command = ["live", *folders, "tests.campus_services:SERVICES", "--date", str(TODAY)]
    command += ["--id-batch-size", "1", "--persons-in-flight", "2"]
    lake = folders[1]
    without_staff = run_live(
        LiveInputs(spark, *folders, make_campus_services(staff=())), [TODAY]
    )
    assert_same_rows(
        without_staff.filter("job = 'person'"), [(TODAY, "person", "aborted", 0, 0, 0)]
    )
    for job in ("term", "person"):
        cli.main(["reopen", job, *folders])
    assert capsys.readouterr().out.split() == [str(TODAY)]

    cli.main(command)
    assert_same_rows(
        Store(spark, f"{lake}/nightly").read("runs"),
        [
            (TODAY, "term", "published", 1, 1, 1),
            (TODAY, "course", "success", 1, 1, 1),
            (TODAY, "person", "success", 4, 4, 4),
        ],
    )
    persons = Store(spark, f"{lake}/person").read("curated")
    routes = persons.selectExpr(
        "person_id", "get_json_object(person_data, '$.personBasic.route')"
    )
    assert_same_rows(
        routes, [("S1", "terms"), ("S2", "ids"), ("S3", "ids"), ("E1", "ids")]
    )
    assert Store(spark, f"{lake}/person").read("requests").count() == 4
    assert FAKE_SSN not in dump_parquet_contents(lake)

    files = list_files(lake)
    cli.main(command)
    cli.main(["query", "latest_per_key", folders[0], "--lake", lake])
    assert capsys.readouterr().out.count("personBasic") == 4
    assert list_files(lake) == files


def test_a_stopped_person_fetch_goes_on_with_its_batches(
    spark, folders, tmp_path, monkeypatch
):
    calls = tmp_path / "calls"
    services = make_campus_services()
    fetch = fetching.fetch

    def persons(request, attempt):
        with calls.open("a") as log:
            log.write(f"{request['route']}{request['batch_no']}\n")
        return services["person_lines"](request, attempt)

    def fetch_until_a_reply_is_kept(*arguments):
        if calls.exists():
            raise OSError("The application is gone")
        return fetch(*arguments)

    endpoints = FAST_RETRY_ENDPOINTS | {
        "person_lines": replace(FAST_RETRY_ENDPOINTS["person_lines"], wave=2)
    }
    inputs = LiveInputs(
        spark, *folders, services | {"person_lines": persons}, endpoints
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(fetching, "fetch", fetch_until_a_reply_is_kept)
        run_live_persons(inputs, [TODAY], id_batch_size=1)
    assert len(calls.read_text().split()) == 2
    with pytest.raises(ValueError, match="batch sizes"):
        run_live_persons(inputs, [TODAY], id_batch_size=2)
    run_live_persons(inputs, [TODAY], persons_in_flight=1, id_batch_size=1)
    assert sorted(calls.read_text().split()) == ["ids1", "ids2", "ids3", "terms1"]
    ledger = build_person_ledger(inputs).select("person_id", "records", "stored")
    assert_same_rows(ledger, [(one, 1, 1) for one in ("S1", "S2", "S3", "E1")])


def test_a_request_that_recovered_is_reported_with_all_its_tries(spark, folders):
    def calendar(request, attempt):
        return (503, "") if attempt == 1 else (200, '{"data":[]}')

    services = {"term_responses": calendar}
    inputs = LiveInputs(spark, *folders, services, FAST_RETRY_ENDPOINTS)
    inputs.fetch_for([TODAY], TermJob(inputs, inputs.lake))
    counts = request_reliability(spark, inputs).select(
        "recovered", "tries", "bad_statuses"
    )
    assert_same_rows(counts, [(1, 2, 1)])


@pytest.mark.parametrize(
    "services, lookups, outcome",
    [
        (make_campus_services(staff=()), 0, ("aborted", 0, 0)),
        (make_campus_services(person_api_is_up=False), 3, ("partial_success", 2, 0)),
    ],
)
def test_an_empty_source_aborts_and_a_failed_batch_is_counted(
    spark, folders, services, lookups, outcome
):
    inputs = LiveInputs(spark, *folders, services, FAST_RETRY_ENDPOINTS)
    job = PersonJob(inputs, inputs.lake)
    inputs.fetch_for([TODAY], job)
    assert inputs.read("lookup_responses").count() == lookups
    assert_same_rows(job.run().select("status", "batch_errors", "inserted"), [outcome])


def test_an_update_makes_up_for_the_replies_that_a_night_lost(spark, folders):
    inputs = LiveInputs(
        spark,
        *folders,
        make_campus_services(person_api_is_up=False),
        FAST_RETRY_ENDPOINTS,
    )
    run_live_persons(inputs, [TODAY])
    cli.main(["update", *folders, "tests.campus_services:SERVICES"])
    job = PersonJob(inputs, inputs.lake, id_batch_size=1)
    everybody = ("S1", "S2", "S3", "E1")
    assert_same_rows(
        job.store.read("updates"), [(TODAY, one, "new") for one in everybody]
    )

    def send(request, attempt, usual=make_campus_services()["person_lines"]):
        record = '{"type":"record","data":{"personid":"S2","email":"a"}}'
        unusual = {
            "S2": record if attempt == 6 else record[:-1],
            "S3": "{",
            "Nobody": record,
        }
        (one,) = request["person_ids"]
        return (200, unusual[one]) if one in unusual else usual(request, attempt)

    ids = create_small_df(
        spark, zip(["S1", "S1", "S2", "S3", "Nobody", None]), "person_id string"
    )
    impatient = replace(PERSON_UPDATES, retry=Retry(PERSON_UPDATES.retry.attempts))
    outcomes = update_persons(job, ids, send, impatient)
    assert_same_rows(
        with_stored_state(job.store, outcomes).select(
            "person_id", "outcome", "versions"
        ),
        [
            ("S1", "unchanged", 1),
            ("S2", "changed", 2),
            ("S3", "failed", 1),
            ("Nobody", "no_document", 0),
        ],
    )
    assert job.store.notes["failed_update_requests"] == 1
    assert FAKE_SSN not in dump_parquet_contents(job.lake)


def test_a_load_takes_over_the_requests_that_its_fetch_built(
    spark, folders, monkeypatch
):
    def noted(step):
        def run(*arguments):
            steps.append(step.__name__)
            return step(*arguments)

        return run

    steps = []
    once_each = ["gate", "bundles", "requests"]
    for name in once_each:
        monkeypatch.setattr(PersonJob, name, noted(getattr(PersonJob, name)))
    inputs = LiveInputs(spark, *folders, make_campus_services(), FAST_RETRY_ENDPOINTS)
    runs = run_live_persons(inputs, [TODAY])
    assert steps == once_each
    assert_same_rows(
        runs.select("status", "population", "inserted"), [("success", 4, 4)]
    )
    requests = (
        Store(spark, f"{inputs.lake}/person")
        .read("requests")
        .select("route", "person_ids")
    )
    assert_same_rows(requests, [("ids", ["E1", "S2", "S3"]), ("terms", ["S1"])])
