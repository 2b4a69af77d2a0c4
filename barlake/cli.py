"""Command-line interface for loading and maintaining a lake and running built-in jobs."""

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from barlake import errors, schemas
from barlake.functions.dates import parse_day
from barlake.lake import history, intake, maintenance, promotion, rebasing
from barlake.lake.backfill import DEFAULT_END, DEFAULT_START, backfill, top_up
from barlake.lake.differences import diff_bars
from barlake.lake.export import export_parquet
from barlake.lake.fundamentals import Fundamentals
from barlake.lake.mirror import sync_mirror
from barlake.lake.share_basis import refresh_split_adjusted
from barlake.lake.store import ENVIRONMENTS, Lake
from barlake.operators.bars import normalise_bars
from barlake.plans.catalog import AREAS, all_jobs, discover_jobs
from barlake.session import session_builder
from barlake.sources.tables import LandedTableSource
from barlake.sources.vendor import Vendor
from barlake.storage import write_table
from barlake.streaming.request_queue import BATCH_SIZE, RequestQueue

# These errors exit with a message instead of a traceback.
_EXPECTED_ERRORS = (
    errors.ConcurrentWriteError,
    errors.EmptyUniverseError,
    errors.SnapshotExpiredError,
    errors.MismatchError,
    errors.UnknownAdjustmentBasisError,
    errors.VendorError,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("barlake").setLevel(logging.INFO)
    try:
        options.command(options)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(f"barlake: {error}") from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="barlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    lake_args = ArgumentParser(add_help=False)
    lake_args.add_argument("root", help="folder or URI of the lake")
    lake_args.add_argument("--env", choices=ENVIRONMENTS, default="prod")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(command=handler)
        return subparser

    backfill_cmd = add_command("backfill", _backfill, lake_args)
    source_group = backfill_cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", metavar="DIR", help="read landed vendor tables"
    )
    source_group.add_argument(
        "--connect", metavar="MODULE:FUNCTION", help="call a vendor's transport"
    )
    backfill_cmd.add_argument(
        "--start", type=parse_day, default=DEFAULT_START, help="first UTC day"
    )
    backfill_cmd.add_argument(
        "--end", type=parse_day, default=DEFAULT_END, help="last UTC day"
    )
    backfill_cmd.add_argument(
        "--tickers", nargs="+", help="load these instead of the dim's tickers"
    )
    backfill_cmd.add_argument(
        "--refresh-dim", action="store_true", help="replace the dim first"
    )
    backfill_cmd.add_argument(
        "--waves", type=int, help="load in this many parts, skipping finished ones"
    )
    backfill_cmd.add_argument(
        "--parallel-calls", type=int, default=Vendor.parallel_calls
    )

    top_up_cmd = add_command("top-up", _load_incremental, lake_args)
    top_up_cmd.add_argument(
        "calendar", help="Parquet of the market days that the lake should cover"
    )
    adjust_cmd = add_command("keep-adjusted", _refresh_adjusted, lake_args)
    adjust_cmd.add_argument("splits", help="Parquet of the stock splits")
    adjust_cmd.add_argument(
        "--start", type=parse_day, default=DEFAULT_START, help="first UTC day"
    )
    adjust_cmd.add_argument(
        "--tickers", nargs="+", help="load these instead of the dim's tickers"
    )
    adjust_cmd.add_argument(
        "--check-prices", action="store_true", help="also find unlisted splits"
    )
    queue_cmd = add_command("queue", _process_queue, lake_args)
    queue_cmd.add_argument(
        "--add", metavar="REQUESTS", help="Parquet of ticker, from_date, to_date"
    )
    queue_cmd.add_argument("--batch-size", type=int, default=BATCH_SIZE)
    for vendor_cmd in (
        top_up_cmd,
        adjust_cmd,
        queue_cmd,
        add_command("fundamentals", _load_fundamentals, lake_args),
    ):
        vendor_cmd.add_argument("--connect", metavar="MODULE:FUNCTION", required=True)
        vendor_cmd.add_argument(
            "--parallel-calls", type=int, default=Vendor.parallel_calls
        )

    add_command("upsert", _upsert, lake_args).add_argument(
        "updates", help="Parquet of landed vendor bars"
    )
    add_command("import", _import, lake_args).add_argument(
        "source", help="folder of ticker=T folders"
    )
    add_command("compact", _compact, lake_args).add_argument(
        "target", help="new folder for the copy"
    )
    add_command("tidy", _vacuum, lake_args).add_argument(
        "--leftovers", help="new folder for a list of them"
    )
    add_command("audit", _audit, lake_args)
    add_command("reindex", _reindex, lake_args)

    rebase_cmd = add_command("rebase", _rebase, lake_args)
    rebase_cmd.add_argument("splits", help="Parquet of the stock splits")
    rebase_cmd.add_argument(
        "day", type=parse_day, help="the day whose shares the prices are for"
    )
    rebase_cmd.add_argument(
        "--merge", metavar="UPDATES", help="Parquet of landed vendor bars to add"
    )
    add_command("log", _show_change_log, lake_args).add_argument(
        "--after-write", type=int, default=0
    )
    add_command("roll-back", _roll_back, lake_args).add_argument(
        "write", type=int, help="the last to keep"
    )
    diff_cmd = add_command("diff", _diff, lake_args)
    diff_cmd.add_argument("target", help="root of the mirror")
    diff_cmd.add_argument("output", help="new folder for the differences")

    promote_cmd = add_command("promote", _promote)
    promote_cmd.add_argument("root", help="folder or URI of the lake")
    promote_cmd.add_argument(
        "--dry-run", action="store_true", help="only count what would happen"
    )
    mirror_cmd = add_command("mirror", _mirror, lake_args)
    mirror_cmd.add_argument("target", help="root of the mirror")
    mirror_cmd.add_argument(
        "--reread", action="store_true", help="take the mirror's digests anew first"
    )
    export_cmd = add_command("export", _export, lake_args)
    export_cmd.add_argument("target", help="root of the plain copy")
    export_cmd.add_argument(
        "--after-write", type=int, help="what the last export printed"
    )

    run_cmd = add_command("run", _run_job)
    run_cmd.add_argument(
        "job", choices=all_jobs(), metavar="job", help="see the jobs command"
    )
    run_cmd.add_argument(
        "tables", help="folder of the landed tables, or ROOT/ENV of a lake"
    )
    run_cmd.add_argument(
        "--output", help="new folder for the result, instead of showing its top"
    )

    add_command("jobs", _list_jobs)
    return parser


def _get_spark_session() -> SparkSession:
    return session_builder().getOrCreate()


def _open_lake(options: Namespace) -> Lake:
    return Lake(_get_spark_session(), options.root, options.env)


def _create_vendor(options: Namespace) -> Vendor:
    return Vendor(
        _get_spark_session(),
        pkgutil.resolve_name(options.connect),
        options.parallel_calls,
    )


def _backfill(options: Namespace) -> None:
    """Load hourly history into a lake."""
    spark = _get_spark_session()
    source = (
        LandedTableSource(spark, options.tables)
        if options.tables
        else _create_vendor(options)
    )
    backfill(
        spark,
        source,
        options.root,
        start=options.start,
        end=options.end,
        tickers=options.tickers,
        env=options.env,
        refresh_dim=options.refresh_dim,
        resumable_waves=options.waves,
    )


def _load_incremental(options: Namespace) -> None:
    """Incrementally load the months missing from a lake."""
    calendar = (
        _get_spark_session().read.schema(schemas.MARKET_DAY).parquet(options.calendar)
    )
    top_up(_open_lake(options), _create_vendor(options), calendar)


def _refresh_adjusted(options: Namespace) -> None:
    """Fetch new months and reload those made stale by a stock split."""
    splits = _get_spark_session().read.schema(schemas.SPLIT).parquet(options.splits)
    kwargs = {
        name: getattr(options, name) for name in ("tickers", "start", "check_prices")
    }
    refresh_split_adjusted(
        _open_lake(options), _create_vendor(options), splits, **kwargs
    )


def _process_queue(options: Namespace) -> None:
    """Process queued bar requests, resuming where the last run stopped."""
    queue = RequestQueue(_open_lake(options))
    if options.add:
        queue.add(_get_spark_session().read.parquet(options.add), options.batch_size)
    queue.drain(_create_vendor(options))


def _load_fundamentals(options: Namespace) -> None:
    """Load the ticker dimension, annual reports and market caps into a lake."""
    Fundamentals(_open_lake(options)).backfill(_create_vendor(options))


def _upsert(options: Namespace) -> None:
    """Upsert new and corrected bars into a lake."""
    updates = (
        _get_spark_session().read.schema(schemas.LANDED_BAR).parquet(options.updates)
    )
    _open_lake(options).upsert_bars(normalise_bars(updates, keep=["seq"]))


def _import(options: Namespace) -> None:
    """Import legacy bar files with inconsistent column types into a lake."""
    intake.import_legacy(_open_lake(options), options.source)


def _compact(options: Namespace) -> None:
    """Write a compacted copy of a lake's bars, with a few large files per month."""
    maintenance.compact(_open_lake(options), options.target)


def _vacuum(options: Namespace) -> None:
    """Replace superseded files. Run only after reads started before a promotion have finished."""
    _open_lake(options).tidy()
    if options.leftovers:
        maintenance.leftovers(_open_lake(options)).write.text(options.leftovers)


def _audit(options: Namespace) -> None:
    """Scan the full lake and fail if any month does not match the index."""
    if (
        problems := maintenance.audit(_open_lake(options))
        .groupBy("problem")
        .count()
        .collect()
    ):
        raise errors.MismatchError(
            ", ".join(f"months {name}: {n}" for name, n in sorted(problems))
        )


def _reindex(options: Namespace) -> None:
    """Rebuild a lake's index from its files."""
    _open_lake(options).table().reindex()


def _rebase(options: Namespace) -> None:
    """Split-adjust a lake to the share basis of a given date, without calling the vendor."""
    spark = _get_spark_session()
    lake = _open_lake(options)
    splits = spark.read.schema(schemas.SPLIT).parquet(options.splits)
    if options.merge:
        landed_bars = spark.read.schema(schemas.LANDED_BAR).parquet(options.merge)
        updates = normalise_bars(landed_bars, keep=["seq", "fetched_at"])
        n_months = rebasing.upsert_split_adjusted(lake, updates, splits, options.day)
    else:
        n_months = rebasing.rebase_lake(lake, splits, options.day)
    print(f"months restated: {n_months}")


def _show_change_log(options: Namespace) -> None:
    """Show how many months each write added, changed or emptied."""
    changes = history.change_log(_open_lake(options), options.after_write)
    for write_id, change_type, n_months in sorted(
        changes.groupBy("write", "change").count().collect()
    ):
        print(f"write {write_id}, months {change_type}: {n_months}")


def _roll_back(options: Namespace) -> None:
    """Roll back to a given write, for example to undo a promotion before tidy has run."""
    print(f"months restored: {history.roll_back(_open_lake(options), options.write)}")


def _diff(options: Namespace) -> None:
    """Write a report of the bars and columns that differ between a lake and its mirror."""
    mirror = Lake(_get_spark_session(), options.target, options.env)
    write_table(diff_bars(_open_lake(options), mirror), options.output)


def _promote(options: Namespace) -> None:
    """Promote months from dev to prod, skipping any that would drop production bars."""
    dev, prod = (
        Lake(_get_spark_session(), options.root, env) for env in ("dev", "prod")
    )
    promote_fn = promotion.plan_promotion if options.dry_run else promotion.promote
    promote_fn(dev, prod).groupBy("action", "needs_copy").count().show()


def _mirror(options: Namespace) -> None:
    """Sync a mirror with this lake, copying only the months that differ."""
    mirror = Lake(_get_spark_session(), options.target, options.env)
    sync_mirror(_open_lake(options), mirror, reread=options.reread)


def _export(options: Namespace) -> None:
    """Export the ticker dimension and each month as single Parquet files at fixed paths."""
    print(
        export_parquet(
            _open_lake(options), options.target, after_write=options.after_write
        )
    )


def _run_job(options: Namespace) -> None:
    """Run a built-in job on landed vendor tables, or on a lake's bars and ticker dimension."""
    result = all_jobs()[options.job](_get_spark_session(), options.tables)
    if options.output:
        write_table(result, options.output)
    else:
        result.show(truncate=False)


def _list_jobs(_options: Namespace) -> None:
    """List the built-in jobs."""
    lines = []
    for area in AREAS:
        lines.append(area)
        for name, job in discover_jobs(area).items():
            lines.append(f"  {name:28}{inspect.getdoc(job).splitlines()[0]}")
    print("\n".join(lines))
