"""CLI command handlers. A truthy return value makes the process exit with status 1."""

from argparse import Namespace

from pyspark.sql.streaming import DataStreamWriter

from martwright.catalog import FEEDS_BY_NAME, JOBS, LAYERS, LOADABLE, STREAMS, TABLES
from martwright.entities.customers import ADDRESS_REPAIR
from martwright.entities.layer import ENTITY_LOADS
from martwright.functions.dates import Calendar
from martwright.model.entities import ENTITY_TABLES
from martwright.model.feeds import STAGING_TABLES
from martwright.model.star import FCT_ORDERS
from martwright.plans.layers import create_missing_tables, set_up_tables
from martwright.plans.runner import PreCommitValidator, run_loads
from martwright.plans.upkeep import compact, find_unused_paths
from martwright.quality.gate import enforce_constraints
from martwright.quality.registry import (
    ALL_CHECKS,
    SCHEDULED_CHECKS,
    has_failed_checks,
    register_checks,
    run_registered_checks,
    sql_check,
)
from martwright.runs.build import run_from_inbox
from martwright.runs.publishing import publish_star
from martwright.runs.reconciling import reconcile_deliveries
from martwright.session import build_session
from martwright.sources.csv_records import read_lines
from martwright.sources.scratch import materialize
from martwright.sources.tables import Export
from martwright.sources.warehouse import Warehouse
from martwright.staging import upkeep
from martwright.staging.files import feed_folders, load_files, validate_files
from martwright.star.layer import build_star_loads
from martwright.star.partitions import export_period
from martwright.star.summary import refresh_sales_summary
from martwright.streaming.inbox import build_inbox_writer, read_staged_stream


def run(options: Namespace) -> bool:
    """Run the scheduled pipeline: stage the inbox, load entities and star schema, run checks."""
    load_kwargs = {
        "calendar": _build_calendar(options),
        "gate": _get_validator(options),
    }
    report = run_from_inbox(
        _build_warehouse(options), options.inbox, options.load_time, **load_kwargs
    )
    report.files.groupBy("outcome").count().show()
    report.checks.drop("check_purpose", "check_sql").show(truncate=False)
    return report.needs_attention()


def setup(options: Namespace) -> None:
    """Create a layer's tables with their default rows."""
    set_up_tables(_build_warehouse(options), LAYERS[options.layer], options.drop)


def adopt(options: Namespace) -> None:
    """Register an export's staging and entity tables in the warehouse without copying them."""
    warehouse = _build_warehouse(options)
    export = Export(warehouse.spark, options.export)
    warehouse.adopt(export, STAGING_TABLES + ENTITY_TABLES, options.discard)


def validate(options: Namespace) -> bool:
    """Validate the structure of CSV files without loading them, listing malformed files first."""
    lines_df = read_lines(build_session(), options.path)
    results_df = materialize(validate_files(lines_df, FEEDS_BY_NAME[options.feed]))
    results_df.orderBy("records", "file_path").show(options.rows, truncate=False)
    return not results_df.filter("verdict = 'malformed'").isEmpty()


def load_feed_files(options: Namespace) -> bool:
    """Merge one feed's CSV files into staging."""
    warehouse = _build_warehouse(options)
    feed = FEEDS_BY_NAME[options.feed]
    files_df = load_files(
        warehouse, feed, options.path, options.load_time, strict=options.strict
    )
    files_df.groupBy("outcome").sum("rows_inserted", "rows_updated").show()
    return not files_df.filter("outcome = 'ERROR'").isEmpty()


def load(options: Namespace) -> bool:
    """Load whole layers or individual tables in dependency order."""
    warehouse = _build_warehouse(options)
    targets = {table for name in options.targets for table in LOADABLE[name]}
    all_loads = ENTITY_LOADS + build_star_loads(_build_calendar(options))
    selected_loads = [
        table_load for table_load in all_loads if table_load.target in targets
    ]
    create_missing_tables(
        warehouse, [table_load.target for table_load in selected_loads]
    )
    load_kwargs = {
        "strict": options.strict,
        "keep_going": options.keep_going,
        "gate": _get_validator(options),
    }
    committed = run_loads(warehouse, selected_loads, options.load_time, **load_kwargs)
    for table, commit in committed.items():
        print(f"{table.name}: {commit.inserted} inserted, {commit.updated} updated")
    return len(committed) < len(selected_loads)


def check(options: Namespace) -> bool:
    """Run the registered quality checks."""
    warehouse = _build_warehouse(options)
    checks = ALL_CHECKS if options.constraints else SCHEDULED_CHECKS
    register_checks(warehouse, options.load_time, checks)
    registry_df = run_registered_checks(warehouse, options.load_time)
    registry_df.drop("check_purpose", "check_sql").show(truncate=False)
    return has_failed_checks(registry_df)


def add_check(options: Namespace) -> None:
    """Register a custom SQL check."""
    custom_check = sql_check(options.check_id, options.sql)
    register_checks(_build_warehouse(options), options.load_time, [custom_check])


def reconcile(options: Namespace) -> bool:
    """Report record outcomes for a loaded inbox, and store the records that have no fact row."""
    outcomes_df = reconcile_deliveries(
        _build_warehouse(options), options.inbox, options.load_time
    )
    outcomes_df.groupBy("fate").sum("records").show()
    return not outcomes_df.filter("fate = 'refused'").isEmpty()


def publish(options: Namespace) -> bool:
    """Copy star schema tables to another warehouse, rejecting any that violate a constraint."""
    source = _build_warehouse(options)
    target = Warehouse(source.spark, options.published)
    report_df = publish_star(source, target, options.load_time)
    report_df.show()
    return not report_df.filter("outcome = 'ERROR'").isEmpty()


def summarise(options: Namespace) -> None:
    """Refresh the monthly sales summary from the fact table."""
    refresh_sales_summary(_build_warehouse(options), options.load_time).groupBy(
        "action"
    ).count().show()


def watch(options: Namespace) -> None:
    """Merge the CSV files of all feeds into staging as they arrive, checkpointing progress."""
    warehouse = _build_warehouse(options)
    folders = feed_folders(warehouse.spark, options.inbox)
    _run_streams(
        [
            build_inbox_writer(warehouse, feed, folder)
            for feed, folder in folders.items()
        ],
        options,
    )


def stream(options: Namespace) -> None:
    """Update a table incrementally from a stream of staged rows."""
    warehouse = _build_warehouse(options)
    stream_df = read_staged_stream(warehouse.spark, options.landing)
    _run_streams([STREAMS[options.stream].writer(warehouse, stream_df)], options)


def repair(options: Namespace) -> None:
    """Backfill addresses for customers that reference the unknown address."""
    (commit,) = run_loads(
        _build_warehouse(options), [ADDRESS_REPAIR], options.load_time
    ).values()
    print(f"{commit.updated} customers repaired")


def deduplicate(options: Namespace) -> None:
    """Deduplicate a feed's staging table, keeping the latest row per order."""
    upkeep.deduplicate(
        _build_warehouse(options), FEEDS_BY_NAME[options.feed], options.load_time
    )


def quarantine(options: Namespace) -> None:
    """Copy valid staged rows to the accepted table and invalid rows to the quarantine table."""
    upkeep.quarantine_faulty_rows(_build_warehouse(options), options.load_time)


def tidy(options: Namespace) -> None:
    """Compact a table's small data directories and print its unreferenced paths."""
    warehouse = _build_warehouse(options)
    table = TABLES[options.table]
    compact(warehouse, table, options.load_time)
    print(*find_unused_paths(warehouse, table), sep="\n")


def show(options: Namespace) -> None:
    """Print a table's first rows, sorted by its first column."""
    table = TABLES[options.table]
    df = _build_warehouse(options)[table].filter(options.where)
    df.orderBy(table.key_column).show(options.rows, truncate=False)


def extract(options: Namespace) -> None:
    """Export one calendar quarter of the fact table as Parquet, with rows sorted and numbered."""
    facts_df = _build_warehouse(options)[FCT_ORDERS]
    export_period(facts_df, options.period, FCT_ORDERS.key_column, options.output)


def jobs(_options: Namespace) -> None:
    """List the available jobs."""
    for name, function in JOBS.items():
        print(f"{name:32}{function.__doc__.splitlines()[0]}")


def job(options: Namespace) -> None:
    """Run a job on a directory of tables, and print or save its result."""
    result_df = JOBS[options.name](build_session(), options.folder)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _build_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.root)


def _build_calendar(options: Namespace) -> Calendar | None:
    return Calendar(*options.calendar) if options.calendar else None


def _get_validator(options: Namespace) -> PreCommitValidator | None:
    return enforce_constraints if options.enforce else None


def _run_streams(writers: list[DataStreamWriter], options: Namespace) -> None:
    """Run streaming queries until all terminate or one fails."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    active_queries = [writer.trigger(**trigger).start() for writer in writers]
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
