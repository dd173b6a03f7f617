"""Load, query and maintain a campus data lake."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from quadlake.actions import create_small_df
from quadlake.entities import COURSE, PERSON
from quadlake.jobs import fetching
from quadlake.jobs.course import CourseJob
from quadlake.jobs.export import DatabaseExporter
from quadlake.jobs.ingest import register_policy
from quadlake.jobs.lake import LakeInputs
from quadlake.jobs.layers import (
    Layers,
    backfill_views,
    read_policy_log,
    get_policy_store,
    read_service,
)
from quadlake.jobs.live import LiveInputs, run_live
from quadlake.jobs.migration import import_lake, get_source_tables
from quadlake.jobs.nightly import JOBS, run_nightly
from quadlake.jobs.person import LegacyPersonJob, PersonJob
from quadlake.jobs.replay import replay
from quadlake.jobs.serving import read_records
from quadlake.jobs.term import TermJob
from quadlake.jobs.term_export import TermExporter
from quadlake.jobs.typed import publish_typed
from quadlake.jobs.updates import get_queued_ids, update_persons
from quadlake.operators import payloads, terms
from quadlake.operators.policies import get_current_policies
from quadlake.plans import catalog
from quadlake.session import build_session
from quadlake.sources import database
from quadlake.sources.tables import Inputs, read_stream
from quadlake.storage.files import Folder
from quadlake.storage.store import Store
from quadlake.streaming import courses, persons

ENTITIES = {entity.name: entity for entity in (PERSON, COURSE)}
STREAMS = {
    PERSON.name: ("person_lines", persons.load_layers),
    COURSE.name: ("course_responses", courses.load_layers),
}

ARGUMENTS = {
    "inputs": {"help": "folder that holds the input tables"},
    "lake": {"help": "folder that holds the lake"},
    "inbox": {"help": "folder in which Parquet files keep arriving"},
    "entity": {"choices": list(ENTITIES)},
    "job": {"choices": list(JOBS)},
    "store": {"help": "folder of one job's tables, such as LAKE/person"},
    "service": {"help": "a registered service, 'full' or 'active_terms'"},
    "services": {
        "help": "module:name of a mapping from response table to send function"
    },
    "paths": {"nargs": "*", "help": "such as /email/address; none ends the service"},
    "connect": {"help": "module:name of a function that opens a DB-API connection"},
    "keys": {
        "nargs": "*",
        "help": "person IDs, or course keys such as UGRD,2258,101,1",
    },
    "documents": {
        "help": "Parquet table of the keys, the nested document and modified_at"
    },
    "name": {
        "choices": sorted(catalog()),
        "metavar": "name",
        "help": "see the list command",
    },
    "--lake": {
        "help": "read this lake's histories, and its responses if it fetches them itself"
    },
    "--date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: today",
    },
    "--first": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first run date",
    },
    "--last": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last run date",
    },
    "--career": {
        "default": terms.UNDERGRADUATE,
        "help": "whose active terms are published",
    },
    "--id-batch-size": {"type": int, "default": payloads.ID_BATCH_SIZE},
    "--term-batch-rows": {"type": int, "default": payloads.TERM_BATCH_ROWS},
    "--sources-in-flight": {"type": int, "help": "open requests per ID source"},
    "--courses-in-flight": {"type": int, "help": "open requests for course pages"},
    "--lookups-in-flight": {"type": int, "help": "open term lookups"},
    "--persons-in-flight": {"type": int, "help": "open requests to the person API"},
    "--legacy": {
        "action": "store_true",
        "help": "use the older person job and its JSON array API",
    },
    "--placeholder": {"default": "?", "help": "the database's parameter mark"},
    "--batch-size": {
        "type": int,
        "default": database.BATCH_SIZE,
        "help": "keys per transaction",
    },
    "--writers": {
        "type": int,
        "default": database.DEFAULT_NUM_WRITERS,
        "help": "concurrent connections",
    },
    "--readers": {
        "type": int,
        "default": database.DEFAULT_NUM_READERS,
        "help": "connections that read",
    },
    "--keys-from": {"help": "Parquet table of the wanted keys"},
    "--service": {"help": "give only this service's views"},
    "--since": {
        "type": date.fromisoformat,
        "help": "send only what runs from this date changed",
    },
    "--replies": {
        "help": "Parquet table of JSON array replies, read in place of person_lines"
    },
    "--drop-repeats": {
        "action": "store_true",
        "help": "also drop versions that changed nothing",
    },
    "--every": {
        "help": "such as '1 minute'; without it the stream ends once it has caught up"
    },
    "--files-per-piece": {"type": int, "help": "the most files to load at once"},
    "--output": {
        "help": "new folder for the result as Parquet; without it a preview is printed"
    },
}
JOB_ARGUMENTS = ("inputs", "lake", "--first", "--last")
BATCH_SIZE_OPTIONS = ("--id-batch-size", "--term-batch-rows")
DATABASE_OPTIONS = ("--batch-size", "--writers", "--readers")
CONCURRENCY_OPTIONS = {
    "id_responses": "--sources-in-flight",
    "course_responses": "--courses-in-flight",
    "lookup_responses": "--lookups-in-flight",
    "person_lines": "--persons-in-flight",
}

Command = Callable[[argparse.Namespace], DataFrame | None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        COMMANDS[name] = handler, arguments
        return handler

    return decorator


def _build_inputs(args: argparse.Namespace) -> Inputs:
    return Inputs(build_session(), args.inputs)


def _build_layers(args: argparse.Namespace) -> Layers:
    store = Store(build_session(), f"{args.lake}/{args.entity}")
    return Layers.set_up(store, ENTITIES[args.entity], _build_inputs(args), args.lake)


def _person_job_factory(args: argparse.Namespace) -> Callable[[Inputs, str], PersonJob]:
    return partial(
        PersonJob,
        id_batch_size=args.id_batch_size,
        term_batch_rows=args.term_batch_rows,
    )


@_register_command("nightly", *JOB_ARGUMENTS, *BATCH_SIZE_OPTIONS)
def _nightly(args):
    """Load landed terms, courses and persons, one run date at a time."""
    person_job = _person_job_factory(args)
    return run_nightly(
        _build_inputs(args), args.lake, args.first, args.last, person_job=person_job
    )


@_register_command(
    "live",
    "inputs",
    "lake",
    "services",
    "--date",
    "--legacy",
    *BATCH_SIZE_OPTIONS,
    *CONCURRENCY_OPTIONS.values(),
)
def _live(args):
    """Fetch one night's data from the upstream services and load it."""
    endpoints = dict(fetching.ENDPOINTS)
    person_job = _person_job_factory(args)
    if args.legacy:
        endpoints["person_lines"], person_job = (
            fetching.LEGACY_PERSON_DOCUMENTS,
            LegacyPersonJob,
        )
    concurrency_limits = {
        table: getattr(args, option.removeprefix("--").replace("-", "_"))
        for table, option in CONCURRENCY_OPTIONS.items()
    }
    services = pkgutil.resolve_name(args.services)
    inputs = LiveInputs(build_session(), args.inputs, args.lake, services, endpoints)
    return run_live(
        inputs.limited_to(**concurrency_limits), [args.date], person_job=person_job
    )


@_register_command(
    "update", "inputs", "lake", "services", "--keys-from", "--id-batch-size", "--output"
)
def _update(args):
    """Fetch the given persons, or those queued by the last run, and store any changes."""
    job = PersonJob(_build_inputs(args), args.lake, args.id_batch_size)
    ids_df = (
        job.spark.read.parquet(args.keys_from)
        if args.keys_from
        else get_queued_ids(job)
    )
    return update_persons(
        job, ids_df, pkgutil.resolve_name(args.services)["person_lines"]
    )


@_register_command("term", *JOB_ARGUMENTS, "--career")
def _term(args):
    """Replace the term calendar and publish the active terms."""
    return TermJob(_build_inputs(args), args.lake, args.career).run(
        first=args.first, last=args.last
    )


@_register_command("course", *JOB_ARGUMENTS)
def _course(args):
    """Load the courses for the published active terms."""
    return CourseJob(_build_inputs(args), args.lake).run(
        first=args.first, last=args.last
    )


@_register_command("person", *JOB_ARGUMENTS, *BATCH_SIZE_OPTIONS)
def _person(args):
    """Load the persons listed by the ID sources."""
    return _person_job_factory(args)(_build_inputs(args), args.lake).run(
        first=args.first, last=args.last
    )


@_register_command("legacy-person", *JOB_ARGUMENTS, "--replies")
def _legacy_person(args):
    """Load persons using the legacy rules."""
    responses_df = build_session().read.parquet(args.replies) if args.replies else None
    job = LegacyPersonJob(_build_inputs(args), args.lake, replies=responses_df)
    return job.run(first=args.first, last=args.last)


@_register_command("replay", "inputs", "lake", "--output")
def _replay(args):
    """Build a new lake using point-in-time policies and list the rejected registrations."""
    replay(_build_inputs(args), args.lake)
    registrations_df = get_policy_store(build_session(), args.lake).read(
        "registrations"
    )
    return registrations_df.filter("reject_reason IS NOT NULL")


@_register_command("reopen", "job", "inputs", "lake")
def _reopen(args):
    """Allow a job's latest runs to be retried if they were aborted, failed or rejected."""
    print(*JOBS[args.job](_build_inputs(args), args.lake).reopen(), sep="\n")


@_register_command(
    "stream", "entity", "inputs", "lake", "inbox", "--every", "--files-per-piece"
)
def _stream(args):
    """Keep an entity's layers up to date as files arrive."""
    table, start_query = STREAMS[args.entity]
    stream_df = read_stream(build_session(), table, args.inbox, args.files_per_piece)
    start_query(stream_df, _build_layers(args), args.every).awaitTermination()


@_register_command("register", "entity", "lake", "service", "paths")
def _register(args):
    """Set a service's allowed paths. They apply to later loads, or immediately with backfill."""
    store = get_policy_store(build_session(), args.lake)
    return register_policy(store, args.entity, args.service, args.paths)


@_register_command("backfill", "entity", "inputs", "lake", "--output")
def _backfill(args):
    """Apply changed policies to all curated rows and report the differences."""
    layers = _build_layers(args)
    current_df = layers.store.read("current")
    return backfill_views(layers.store, layers.entity, current_df, layers.policies)


@_register_command("read", "store", "service", "--output")
def _read(args):
    """Read the data that a service is allowed to access."""
    return read_service(Store(build_session(), args.store), args.service)


@_register_command(
    "get", "entity", "lake", "keys", "--keys-from", "--service", "--output"
)
def _get(args):
    """Look up the current documents and views of persons or courses by key."""
    spark = build_session()
    entity = ENTITIES[args.entity]
    key_rows = [key.split(",", len(entity.keys) - 1) for key in args.keys]
    keys_df = create_small_df(
        spark, key_rows, ", ".join(f"{name} string" for name in entity.keys)
    )
    keys_df = spark.read.parquet(args.keys_from) if args.keys_from else keys_df
    return read_records(args.lake, entity, keys_df, args.service)


@_register_command("publish-typed", "entity", "inputs", "lake", "documents")
def _publish_typed(args):
    """Redact a table of typed documents and publish one typed table per service."""
    inputs = _build_inputs(args)
    entity = ENTITIES[args.entity]
    store = Store(inputs.spark, f"{args.lake}/typed_{entity.name}")
    policies = get_current_policies(read_policy_log(inputs, args.lake), entity)
    publish_typed(store, inputs.spark.read.parquet(args.documents), entity, policies)


@_register_command("import", "lake", "connect", "--placeholder", "--readers")
def _import(args):
    """Bootstrap a lake from the histories and policies in an existing relational database."""
    tables = get_source_tables(pkgutil.resolve_name(args.connect), args.placeholder)
    import_lake(build_session(), tables, args.lake, args.readers)


@_register_command(
    "export", "job", "lake", "connect", "--placeholder", "--since", *DATABASE_OPTIONS
)
def _export(args):
    """Sync a job's tables to a relational database."""
    store = Store(build_session(), f"{args.lake}/{args.job}")
    connect = pkgutil.resolve_name(args.connect)
    if args.job == TermJob.name:
        TermExporter(store.spark, connect, args.placeholder).publish(store)
        return
    limits = {
        "batch_size": args.batch_size,
        "writers": args.writers,
        "readers": args.readers,
    }
    exporter = DatabaseExporter(
        store, ENTITIES[args.job], connect, args.placeholder, **limits
    )
    result = exporter.publish(args.since)
    print(f"{result.rows} keys sent")
    if result.failed_rows:
        raise SystemExit(
            f"{result.failed_rows} keys did not arrive; export again to send them"
        )


@_register_command("scrub", "entity", "inputs", "lake", "--drop-repeats")
def _scrub(args):
    """Remove sensitive fields from all stored layers, and print the folders no longer in use."""
    print(*_build_layers(args).scrub(args.drop_repeats), sep="\n")


@_register_command("compact", "store")
def _compact(args):
    """Compact a job's tables into fewer, evenly sized files, and print the unused folders."""
    store = Store(build_session(), args.store)
    load = store.begin()
    for name, table in store.tables.items():
        if len(table.loads) > 1:
            load.compact(name)
    load.publish()
    print(*store.unused_folders(), sep="\n")


@_register_command("query", "name", "inputs", "--lake", "--output")
def _query(args):
    """Run a predefined query."""
    spark = build_session()
    inputs = _build_inputs(args)
    if args.lake:
        if Folder(spark, args.lake).has("landing"):
            inputs = LiveInputs(spark, args.inputs, args.lake, services={})
        inputs = LakeInputs(inputs, args.lake)
    return catalog()[args.name](spark, inputs)


@_register_command("list")
def _list(args):
    """List the predefined queries."""
    for name, query in sorted(catalog().items()):
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _preview(df: DataFrame) -> None:
    if "run_date" in df.columns:
        df = df.orderBy("run_date", ascending=False)
    df.show(100, truncate=100)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="quadlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quadlake").setLevel(logging.INFO)
    result_df = args.run(args)
    if args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        _preview(result_df)
