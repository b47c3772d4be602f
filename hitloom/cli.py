"""Web access-log analytics on Spark: ship logs, run streams and batch jobs, and read their stores."""

import json
import logging
from argparse import SUPPRESS, ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date, timedelta
from inspect import signature
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitloom import schemas
from hitloom.jobs import bulk_loads
from hitloom.jobs.backfill import Backfill
from hitloom.jobs.daily_load import DailyTraffic
from hitloom.jobs.rebuild import rebuild_from_store
from hitloom.jobs.recovery import recover_lines
from hitloom.plans.catalog import QUERIES
from hitloom.settings import DEFAULTS, Settings
from hitloom.stores import connectors, raw, search
from hitloom.streaming import application, batch_reports, shipper
from hitloom.streaming.catalog import STREAM_JOBS
from hitloom.streaming.runtime import DEFAULT_STREAM_CONFIG, Pace, await_termination
from hitloom.workspace import scratch_space

_Choices = TypeVar("_Choices", Settings, Pace, search.IndexOptions)

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def _parse_duration(text: str) -> timedelta:
    if not text[:-1].isdigit() or text[-1] not in _DURATION_UNITS:
        raise ArgumentTypeError(
            f"expected a duration such as 30s, 5m, 6h or 2d, got {text!r}"
        )
    return timedelta(**{_DURATION_UNITS[text[-1]]: int(text[:-1])})


def _apply_overrides(defaults: _Choices, args: Namespace) -> _Choices:
    """Return a copy of ``defaults`` with the command-line overrides applied."""
    return replace(
        defaults,
        **{
            field.name: vars(args)[field.name]
            for field in fields(defaults)
            if field.name in args
        },
    )


def _get_spark_session(args: Namespace) -> SparkSession:
    # Disable DataFrame debugging: capturing a call site for every expression slows down micro-batch planning.
    spark_conf = {
        "spark.ui.enabled": args.ui,
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    return (
        SparkSession.builder.appName(f"hitloom {args.command}")
        .config(map=spark_conf)
        .getOrCreate()
    )


def _read_records(args: Namespace) -> DataFrame:
    return (
        _get_spark_session(args)
        .read.schema(schemas.RECEIVED_RECORD)
        .parquet(args.records)
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if "output" in args:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _ship(args: Namespace) -> None:
    """Publish the lines of new log files to the topic."""
    stream_config = _apply_overrides(shipper.SHIPPER_STREAM_CONFIG, args)
    key = args.key or None
    await_termination(
        shipper.start_shipper(
            _get_spark_session(args),
            args.logs,
            args.topic,
            args.checkpoint,
            stream_config,
            key=key,
        )
    )


def _run(args: Namespace) -> None:
    """Stream the topic to the console, an archive, windowed traffic metrics, the report and its search index."""
    store_paths = {name: f"{args.store}/{name}" for name in args.keep}
    sinks = application.Sinks(
        **store_paths,
        index=args.index,
        index_options=_apply_overrides(search.DEFAULT_INDEX_OPTIONS, args),
    )
    stream_config = _apply_overrides(DEFAULT_STREAM_CONFIG, args)
    settings = _apply_overrides(DEFAULTS, args)
    application.run_application(
        _get_spark_session(args),
        args.topic,
        sinks,
        args.checkpoint,
        stream_config,
        settings,
    )


def _stream(args: Namespace) -> None:
    """Run a streaming job that updates one store from the topic."""
    job = STREAM_JOBS[args.job]
    stream_config = _apply_overrides(job.pace, args)
    settings = _apply_overrides(DEFAULTS, args)
    await_termination(
        job.start(
            _get_spark_session(args),
            args.topic,
            args.store,
            args.checkpoint,
            stream_config,
            settings,
        )
    )


def _feed_search(args: Namespace) -> None:
    """Send each micro-batch's report to a search index."""
    configs = (
        _apply_overrides(defaults, args)
        for defaults in (DEFAULT_STREAM_CONFIG, DEFAULTS, batch_reports.FEED_OPTIONS)
    )
    await_termination(
        batch_reports.start_search_feed(
            _get_spark_session(args), args.topic, args.index, args.checkpoint, *configs
        )
    )


def _watch(args: Namespace) -> None:
    """Print the topic's records as they arrive, without storing them."""
    await_termination(
        application.start_console(
            _get_spark_session(args),
            args.topic,
            args.checkpoint,
            _apply_overrides(DEFAULT_STREAM_CONFIG, args),
        )
    )


def _read(args: Namespace) -> None:
    """Show or export the current rows of a streaming job's store."""
    _write_or_show(
        STREAM_JOBS[args.job].read(_get_spark_session(args), args.store), args
    )


def _backfill(args: Namespace) -> None:
    """Load a whole set of log files into raw, quarantine and metric tables."""
    Backfill(_get_spark_session(args), args.store).run(
        args.logs, _apply_overrides(DEFAULTS, args), apply_offset=args.apply_offset
    )


def _merge(args: Namespace) -> None:
    """Upsert records into the raw store."""
    bulk_loads.merge_records(_read_records(args), args.store)


def _compact(args: Namespace) -> None:
    """Drop superseded rows and compact small files in a raw store or archive. Its stream must be stopped."""
    (raw.archive if args.archive else raw.raw_store)(
        _get_spark_session(args), args.store
    ).compact()


def _recover(args: Namespace) -> None:
    """Move quarantined lines that are valid requests to a record store."""
    recover_lines(_get_spark_session(args), args.quarantine, args.store)


def _documents(args: Namespace) -> None:
    """Upsert the records' wide report into a document store."""
    bulk_loads.merge_documents(
        _read_records(args), args.store, _apply_overrides(DEFAULTS, args)
    )


def _rebuild(args: Namespace) -> None:
    """Rebuild traffic and trends for a date range from the raw store."""
    date_range = args.first_day, args.last_day
    rebuild_from_store(
        _get_spark_session(args),
        args.raw_store,
        args.store,
        *date_range,
        _apply_overrides(DEFAULTS, args),
    )


def _load_day(args: Namespace) -> None:
    """Load the records received on one day into a windowed traffic store."""
    daily_df = _read_records(args).filter(col("received_at").cast("date") == args.day)
    DailyTraffic(
        _get_spark_session(args), args.store, _apply_overrides(DEFAULTS, args)
    ).load(daily_df, args.day)


def _export_json(args: Namespace) -> None:
    """Write records as JSON-lines files."""
    bulk_loads.export_json_lines(_read_records(args), args.folder)


def _import_json(args: Namespace) -> None:
    """Load JSON-lines files into a record table, overwriting the affected day partitions."""
    bulk_loads.import_json_lines(_get_spark_session(args), args.folder, args.store)


def _query(args: Namespace) -> None:
    """Run a predefined query on a dataset directory."""
    query = QUERIES[args.name]
    query_kwargs = (
        {"site": args.site}
        if "site" in args and "site" in signature(query).parameters
        else {}
    )
    spark = _get_spark_session(args)
    with scratch_space(spark):
        _write_or_show(query(spark, args.dataset, **query_kwargs), args)


def _list(_: Namespace) -> None:
    """List the streaming jobs and predefined queries."""
    print(
        "Streaming jobs:",
        *(f"  {name:30}{job.purpose}" for name, job in STREAM_JOBS.items()),
        sep="\n",
    )
    print(
        "Queries:",
        *(
            f"  {name:30}{query.__doc__.splitlines()[0]}"
            for name, query in QUERIES.items()
        ),
        sep="\n",
    )


def _index_mapping(_: Namespace) -> None:
    """Print the mapping used to create the search index."""
    print(json.dumps(search.index_mapping(), indent=2))


def _table_definition(args: Namespace) -> None:
    """Print the DDL statement that creates the raw store in Cassandra."""
    print(connectors.CassandraTable(args.table).definition())


_RUN_OUTPUTS = ("archive", "traffic", "report")

_ARGUMENTS = {
    "job": {
        "choices": STREAM_JOBS,
        "metavar": "job",
        "help": f"one of {', '.join(STREAM_JOBS)}",
    },
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a query that the command 'list' shows",
    },
    "logs": {"help": "folder of plain-text log files"},
    "topic": {
        "help": "kafka://host:port/name, or a folder that stands in for the topic"
    },
    "store": {"help": "folder of the store"},
    "raw_store": {"help": "folder of the raw store"},
    "quarantine": {"help": "folder of the rejected lines"},
    "checkpoint": {"help": "shared folder for the job's progress; reuse it to resume"},
    "index": {"help": "elasticsearch://host:port/index"},
    "table": {"help": "cassandra://host:port/keyspace/table"},
    "records": {"help": "Parquet table of received records"},
    "folder": {"help": "folder of JSON-lines files"},
    "dataset": {"help": "folder with one <table>.parquet for each input table"},
    **dict.fromkeys(
        ("day", "first_day", "last_day"),
        {"type": date.fromisoformat, "help": "YYYY-MM-DD"},
    ),
    "--output": {
        "help": "write all rows to this new Parquet folder instead of showing the first"
    },
    "--site": {
        "help": "scheme and host of the logged site, for the queries that rank pages"
    },
    "--key": {
        "default": shipper.DEFAULT_KEY,
        "help": "message key; an empty one spreads lines over partitions",
    },
    "--apply-offset": {
        "action": "store_true",
        "default": False,
        "help": "convert logged times to UTC",
    },
    "--archive": {
        "action": "store_true",
        "default": False,
        "help": "the store is an archive, not a raw store",
    },
    "--keep": {
        "nargs": "+",
        "choices": _RUN_OUTPUTS,
        "default": _RUN_OUTPUTS,
        "help": "what to keep in the store (default all)",
    },
    "--index": {
        "default": None,
        "help": "also keep the report in elasticsearch://host:port/index, or in a folder",
    },
    "--document-id": {
        "type": lambda text: tuple(text.split(",")),
        "help": "columns of a document's id, with commas",
    },
    "--bulk-size": {
        "type": int,
        "help": "documents per request to the index (default 1000)",
    },
    "--refresh": {
        "choices": ("true", "false", "wait_for"),
        "help": "refresh policy of the index (default wait_for)",
    },
    "--interval": {
        "type": _parse_duration,
        "help": "time between micro-batches, such as 10s",
    },
    "--once": {
        "dest": "interval",
        "action": "store_const",
        "const": None,
        "help": "take what is there, then stop",
    },
    "--max-rows": {
        "type": int,
        "help": "most messages in a micro-batch; 0 for no limit",
    },
    "--period": {
        "type": _parse_duration,
        "help": "time per folder that a batch replaces; fixed by the first write",
    },
    "--state-partitions": {
        "type": int,
        "help": "tasks that share the state; fixed by the first start",
    },
    "--window": {"type": _parse_duration, "help": "length of a window (default 5m)"},
    "--frame": {"type": int, "help": "windows in a moving average (default 3)"},
    "--traffic-factor": {
        "type": float,
        "help": "threshold of a traffic spike (default 2)",
    },
    "--error-factor": {
        "type": float,
        "help": "threshold of an error spike (default 0.1)",
    },
    "--bandwidth-factor": {
        "type": float,
        "help": "threshold of a bandwidth spike (default 3)",
    },
    "--lateness": {
        "type": _parse_duration,
        "help": "how long a closing window waits for records (default 10m)",
    },
    "--horizon": {
        "type": _parse_duration,
        "help": "forget windows this long after their end (default never)",
    },
    "--client-limit": {
        "type": int,
        "help": "requests allowed per client and window (default 20)",
    },
}

_TRIGGER_OPTIONS = "--interval --once --max-rows"
_TREND_OPTIONS = "--window --frame --traffic-factor --error-factor --bandwidth-factor"
_STATE_OPTIONS = "--state-partitions --horizon"
_INDEX_OPTIONS = "--document-id --bulk-size --refresh"

_COMMANDS: dict[str, tuple[Callable[[Namespace], None], str]] = {
    "ship": (_ship, "logs topic checkpoint --key --interval --once"),
    "run": (
        _run,
        f"topic store checkpoint --keep --index {_INDEX_OPTIONS} {_TRIGGER_OPTIONS} {_TREND_OPTIONS} --period",
    ),
    "stream": (
        _stream,
        f"job topic store checkpoint {_TRIGGER_OPTIONS} {_TREND_OPTIONS} {_STATE_OPTIONS} --period --lateness --client-limit",
    ),
    "feed-search": (
        _feed_search,
        f"topic index checkpoint {_INDEX_OPTIONS} {_TRIGGER_OPTIONS} {_TREND_OPTIONS}",
    ),
    "watch": (_watch, f"topic checkpoint {_TRIGGER_OPTIONS}"),
    "read": (_read, "job store --output"),
    "backfill": (_backfill, f"logs store --apply-offset {_TREND_OPTIONS}"),
    "merge": (_merge, "records store"),
    "compact": (_compact, "store --archive"),
    "recover": (_recover, "quarantine store"),
    "documents": (_documents, f"records store {_TREND_OPTIONS}"),
    "rebuild": (_rebuild, f"raw_store store first_day last_day {_TREND_OPTIONS}"),
    "load-day": (_load_day, "records store day --window"),
    "export-json": (_export_json, "records folder"),
    "import-json": (_import_json, "folder store"),
    "query": (_query, "name dataset --output --site"),
    "list": (_list, ""),
    "index-mapping": (_index_mapping, ""),
    "table-definition": (_table_definition, "table"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hitloom", description=__doc__)
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web UI while the command runs"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            argument_default=SUPPRESS,
        )
        subparser.set_defaults(action=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or Spark's own configuration."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hitloom").setLevel(logging.INFO)
    args.action(args)
