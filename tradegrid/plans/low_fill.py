"""Queries for streaks of low fill rate and the alerts they trigger."""

from pyspark.sql import DataFrame, SparkSession

from tradegrid.jobs.alerting import update_alerts
from tradegrid.jobs.loaded import RESENDS, WORKBOOKS, CombinedInputs, load_table
from tradegrid.jobs.mailbox_ingest import MAILED_ORDERS, ingest_mailbox
from tradegrid.jobs.monthly import feed_store
from tradegrid.kpis import ORDERS
from tradegrid.operators.alerts import LIST_LENGTH, latest_alerts, top_alerts
from tradegrid.operators.slices import filter_towns
from tradegrid.operators.streaks import (
    DEFAULT_RULE,
    StreakRule,
    episodes,
    next_low_dates,
    running_streaks,
)
from tradegrid.session import new_temp_path
from tradegrid.sinks.outbox import OUTBOX, post_messages
from tradegrid.sinks.store import Store, open_store
from tradegrid.sources.inputs import ALERT_EXCLUDE, ALERT_FOCUS, Inputs


def low_fill_alert_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    threshold: float = DEFAULT_RULE.threshold,
    days: int = DEFAULT_RULE.days,
    top: int = LIST_LENGTH,
) -> DataFrame:
    """Post alerts to the outbox listing each focus town's highest-value products with an active low-fill streak."""
    inputs = Inputs(spark, data_dir)
    focus_towns = inputs.towns(ALERT_FOCUS)
    excluded_towns = inputs.towns(ALERT_EXCLUDE)
    rule = StreakRule(threshold, days)
    messages_df = latest_alerts(
        inputs.orders(), inputs.plan(), focus_towns, excluded_towns, rule, top
    )
    return post_messages(open_store(spark, store_dir), messages_df)


def alert_correction_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    focus_towns: DataFrame | None = None,
    threshold: float = DEFAULT_RULE.threshold,
    days: int = DEFAULT_RULE.days,
    top: int = LIST_LENGTH,
) -> DataFrame:
    """Update alerts after each load (orders, re-sent files, plan workbooks, mailbox) and return all posted messages.

    Each of the four runs corrects or retracts alerts posted by earlier runs. If ``focus_towns`` (a DataFrame of
    upper-case ``town`` names) is omitted, all towns are monitored.
    """
    inputs = Inputs(spark, data_dir)
    root = store_dir or new_temp_path(spark, "reports")
    loaded_store = Store(spark, f"{root}/loaded")
    outbox = Store(spark, f"{root}/alerts")
    mailbox_store = feed_store(spark, root, ORDERS)
    combined_inputs = CombinedInputs(loaded_store, {ORDERS: mailbox_store}, data_dir)
    sources = (ORDERS, RESENDS, WORKBOOKS, "deliveries")
    for run_no, source in enumerate(sources, 1):
        if source == "deliveries":
            ingest_mailbox(
                mailbox_store,
                MAILED_ORDERS,
                inputs.table(source),
                inputs.table(WORKBOOKS),
                whole_mailbox=True,
            )
        else:
            load_table(loaded_store, inputs, source)
        # After a restart the tables may be ahead of the completed alert runs, so only the final run is ever repeated.
        if run_no > outbox.run_no or run_no == len(sources):
            update_alerts(
                combined_inputs,
                outbox,
                focus_towns,
                StreakRule(threshold, days),
                top,
                occasion=source,
            )
    return outbox.read(OUTBOX).select(
        "run_no", "town", "alert_date", "basepacks", "pack_list", "message"
    )


def daily_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alerts that each non-excluded town would have received on each historical date."""
    inputs = Inputs(spark, data_dir)
    monitored_orders_df = filter_towns(
        inputs.orders(), exclude=inputs.towns(ALERT_EXCLUDE)
    )
    return top_alerts(monitored_orders_df, inputs.plan())


def low_fill_next_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each low-fill date with the cell's next four, to show how quickly shortfalls recur."""
    inputs = Inputs(spark, data_dir)
    return next_low_dates(
        filter_towns(inputs.orders(), exclude=inputs.towns(ALERT_EXCLUDE))
    )


def running_low_fill_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells, towns and products with an active low-fill streak of at least five days."""
    inputs = Inputs(spark, data_dir)
    # Filter out excluded channels last, because they still count toward product subtotals.
    return filter_towns(
        running_streaks(inputs.orders()), exclude=inputs.towns(ALERT_EXCLUDE)
    )


def low_fill_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all past and active low-fill streaks of at least five days, with the cases lost in each."""
    return episodes(Inputs(spark, data_dir).orders())
