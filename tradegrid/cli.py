"""Command-line interface: ``python -m tradegrid <command>``, or ``spark-submit tradegrid/__main__.py``."""

import argparse
import inspect
import logging
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, to_json

from tradegrid.functions.periods import GRAINS, month_name
from tradegrid.jobs.alerting import update_alerts
from tradegrid.jobs.all_feeds import run_all_feeds
from tradegrid.jobs.backfill import backfill, refresh_reports
from tradegrid.jobs.compaction import TARGET_FILE_BYTES, compact_store
from tradegrid.jobs.daily import run_daily
from tradegrid.jobs.export import export_published, export_sheets
from tradegrid.jobs.loaded import LoadedInputs, load_inputs
from tradegrid.jobs.mailbox_ingest import MailedFeed, mailed_feeds, rejected_files
from tradegrid.jobs.mailbox_reload import load_mailbox
from tradegrid.jobs.monthly import feed_store, run_month
from tradegrid.kpis import KPIS
from tradegrid.operators.alerts import LIST_LENGTH
from tradegrid.operators.layout import matrix_pivot
from tradegrid.operators.streaks import DEFAULT_RULE, StreakRule
from tradegrid.plans import discover_queries
from tradegrid.session import build_session
from tradegrid.sinks.outbox import OUTBOX
from tradegrid.sinks.reports import ReportStore
from tradegrid.sinks.store import Store
from tradegrid.sources.inputs import ALERT_FOCUS, Inputs
from tradegrid.sources.workbooks import PLAN_LAYOUT

_MAIL_OPTIONS = inspect.signature(mailed_feeds).parameters

# Escape quotes the way spreadsheet programs expect, and preserve whitespace in names.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _parse_month(text: str) -> str:
    return month_name(date.fromisoformat(f"{text}-01"))


def _print_report_summary(stores: Sequence[ReportStore]) -> None:
    for report_store in stores:
        print(
            f"{report_store.kpi.name}: {len(report_store.list_reports())} period reports in {report_store.root}"
        )


def _print_rejected_summary(
    spark: SparkSession, root: str, feeds: Iterable[str]
) -> None:
    for feed in sorted(feeds):
        rejected_df = rejected_files(feed_store(spark, root, feed))
        for reason, count in sorted(rejected_df.groupBy("reason").count().collect()):
            print(f"{feed}: {count} rejected as {reason}")


def _build_feeds(options: argparse.Namespace) -> dict[str, MailedFeed]:
    return mailed_feeds(**{name: getattr(options, name) for name in _MAIL_OPTIONS})


def _build_inputs(spark: SparkSession, options: argparse.Namespace) -> Inputs:
    if options.loaded is None:
        return Inputs(spark, options.data)
    store = Store(spark, options.loaded)
    if not store.run_no:
        raise ValueError(f"nothing has been loaded into {options.loaded}")
    return LoadedInputs(store, options.data)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = load_inputs(
        Store(spark, options.store), Inputs(spark, options.data), options.plan_sheet
    )
    print(f"{', '.join(tables) or 'nothing'} loaded into {options.store}")


def _run_month(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = _build_inputs(spark, options)
    kpis = [KPIS[name] for name in options.kpi]
    feeds = _build_feeds(options)
    stores = [
        run_month(inputs, kpi, options.as_of, options.store, options.lag_days, feeds)
        for kpi in kpis
    ]
    _print_report_summary(stores)
    _print_rejected_summary(spark, options.store, {kpi.feed for kpi in kpis})
    if options.sheets:
        export_published(
            stores,
            [month_name(options.as_of - timedelta(options.lag_days))],
            options.sheets,
        )


def _run_all(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = Inputs(spark, options.data)
    kpis = [KPIS[name] for name in options.kpi]
    feeds = _build_feeds(options)
    _print_report_summary(
        run_all_feeds(
            inputs, options.store, feeds, options.plan_sheet, kpis, options.months
        )
    )
    _print_rejected_summary(spark, options.store, feeds)


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    kpis = [KPIS[name] for name in options.kpi]
    rule = StreakRule(options.threshold, options.days)
    _print_report_summary(
        run_daily(
            Inputs(spark, options.data),
            options.store,
            options.cutoff,
            kpis,
            rule,
            options.top,
        )
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    compacted_days = compact_store(spark, options.store, options.target_mb << 20)
    if not compacted_days:
        raise ValueError(f"{options.store} holds no fact table")
    for table, days in compacted_days.items():
        print(f"{table}: {len(days)} days compacted")


def _load_mail(spark: SparkSession, options: argparse.Namespace) -> None:
    stores = load_mailbox(
        Inputs(spark, options.data), options.store, _build_feeds(options)
    )
    print(f"{', '.join(stores)} loaded into {options.store}")
    _print_rejected_summary(spark, options.store, stores)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = _build_inputs(spark, options)
    kpis = [KPIS[name] for name in options.kpi]
    _print_report_summary(
        refresh_reports(inputs, options.store, kpis, months=options.months)
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = _build_inputs(spark, options)
    kpis = [KPIS[name] for name in options.kpi]
    _print_report_summary(
        backfill(
            inputs, options.store, kpis, options.months, options.grains, options.name
        )
    )


def _alert(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = _build_inputs(spark, options)
    outbox = Store(spark, options.store)
    last_run = outbox.run_no
    update_alerts(
        inputs,
        outbox,
        inputs.towns(ALERT_FOCUS),
        StreakRule(options.threshold, options.days),
        options.top,
    )
    posted_df = outbox.read(
        OUTBOX, outbox.partitions(OUTBOX, after_run=last_run)
    ).where(col("run_no") > last_run)
    print(f"{posted_df.count()} messages posted to {options.store}")


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = _build_inputs(spark, options)
    kpis = [KPIS[name] for name in options.kpi]
    months = export_sheets(
        inputs, options.out, kpis, months=options.months, keep_days=options.keep_days
    )
    print(f"new sheets for {', '.join(months) or 'no month'} in {options.out}")


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    report_store = ReportStore(spark, options.store, KPIS[options.kpi])
    cells_df = report_store.traded_cells([(month_name(options.period), options.period)])
    towns = [town.upper() for town in options.towns]
    pivoted_df = matrix_pivot(
        cells_df.where(col("town").isin(towns)), report_store.kpi, towns
    )
    pivoted_df.orderBy("basepack").show(options.rows, truncate=40)


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in Store(spark, options.store).unused_folders(options.keep_runs):
        print(folder)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    optional_args = {"store_dir": options.store, "as_of": options.as_of}
    query_kwargs = {
        name: value for name, value in optional_args.items() if value is not None
    }
    if unknown_args := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(
            f"{options.name} takes no {' and no '.join(sorted(unknown_args))}"
        )
    result_df = query(spark, options.data, **query_kwargs)
    if not options.out:
        result_df.show(truncate=40)
    elif options.csv:
        json_columns = {
            name: to_json(name)
            for name, dtype in result_df.dtypes
            if dtype.startswith("array")
        }
        result_df.withColumns(json_columns).write.csv(options.out, **_CSV_OPTIONS)
    else:
        result_df.write.parquet(options.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tradegrid", description="Distribution KPI reports on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    def add_command(name: str, action, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    load = add_command(
        "load",
        _load,
        "merge re-sent orders, land stock lines and read the plan workbooks",
    )
    mail = add_command(
        "mail",
        _load_mail,
        "load the whole mailbox, or load it again with other settings",
    )
    refresh = add_command(
        "refresh",
        _refresh,
        "publish the months whose input has changed, keeping published days",
    )
    run = add_command(
        "run", _run_all, "load every source and publish the months that have changed"
    )

    month = add_command(
        "month", _run_month, "load a month's mailed files and publish its reports"
    )
    month.add_argument(
        "--as-of", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    month.add_argument(
        "--lag-days", type=int, default=0, help="report up to this many days earlier"
    )
    month.add_argument(
        "--sheets", help="also export the month's reports as CSV into this folder"
    )

    backfill_cmd = add_command(
        "backfill", _backfill, "rebuild the reports from the landed history"
    )
    backfill_cmd.add_argument("--grains", nargs="+", choices=GRAINS)
    backfill_cmd.add_argument(
        "--name", default="backfill", help="the same name resumes, a new one restates"
    )

    daily = add_command(
        "daily",
        _run_daily,
        "load what has arrived, publish the months that it changes, and alert",
    )
    daily.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="leave lines received from then on for later",
    )

    alert = add_command(
        "alert", _alert, "post, correct or withdraw the latest day's low-fill alerts"
    )
    for subparser in (daily, alert):
        subparser.add_argument(
            "--threshold", type=float, default=DEFAULT_RULE.threshold
        )
        subparser.add_argument("--days", type=int, default=DEFAULT_RULE.days)
        subparser.add_argument("--top", type=int, default=LIST_LENGTH)

    compact = add_command(
        "compact", _compact, "merge the small files of a store's fact tables"
    )
    compact.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="the size of a merged file",
    )

    export = add_command(
        "export", _export, "export the landed history's reports as CSV sheets"
    )
    export.add_argument(
        "--out", required=True, help="books that are up to date there are skipped"
    )
    export.add_argument(
        "--keep-days", action="store_true", help="never replace the sheet of a day"
    )

    compare = add_command(
        "compare",
        _compare,
        "show a published report with a column for each chosen town",
    )
    compare.add_argument("kpi", choices=KPIS)
    compare.add_argument(
        "period", help="such as 2024-02-05, 2024-02-TDP1 or 2024-02-MTD"
    )
    compare.add_argument("towns", nargs="+")
    compare.add_argument(
        "--rows", type=int, default=50, help="how many products to print"
    )

    unused = add_command(
        "unused",
        _list_unused_folders,
        "list a store's replaced folders, for a retention job to remove",
    )
    unused.add_argument(
        "--keep-runs", type=int, default=3, help="spare what this many latest runs show"
    )

    query = add_command("query", _run_query, "run a named query, ingest job or stream")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--store", help="where a job keeps its tables between runs")
    query.add_argument("--as-of", type=date.fromisoformat, metavar="YYYY-MM-DD")
    query.add_argument(
        "--out",
        help="write the result into this new folder instead of showing its start",
    )
    query.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )

    for subparser in (load, run):
        subparser.add_argument("--plan-sheet", default=PLAN_LAYOUT.sheet)
    for subparser in (month, mail, run):
        for name, param in _MAIL_OPTIONS.items():
            flag = f"--{name.replace('_', '-')}"
            nargs = None if isinstance(param.default, str) else "+"
            subparser.add_argument(
                flag, nargs=nargs, default=param.default, help="default: %(default)r"
            )
    for subparser in (
        load,
        mail,
        refresh,
        run,
        daily,
        month,
        backfill_cmd,
        alert,
        export,
        query,
    ):
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
    for subparser in (
        load,
        mail,
        refresh,
        run,
        daily,
        month,
        backfill_cmd,
        alert,
        compact,
        compare,
        unused,
    ):
        subparser.add_argument(
            "--store", required=True, help="the folder that the job keeps up"
        )
    for subparser in (refresh, run, backfill_cmd, export):
        subparser.add_argument(
            "--months", nargs="+", type=_parse_month, metavar="YYYY-MM"
        )
    for subparser in (refresh, run, daily, month, backfill_cmd, export):
        subparser.add_argument("--kpi", nargs="+", choices=KPIS, default=list(KPIS))
    for subparser in (refresh, month, backfill_cmd, alert, export):
        subparser.add_argument(
            "--loaded", help="a store of the load command, preferred to the raw tables"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("tradegrid").setLevel(logging.INFO)
        options.action(build_session(), options)
