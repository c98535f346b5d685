"""The command line: ``python -m salesvane <command>``, or the same through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from salesvane.jobs.account_figures import refresh_account_figures
from salesvane.jobs.order_ledger import OrderLedger
from salesvane.jobs.product_revenue import restate_product_revenue
from salesvane.jobs.reach_sketches import write_reach_sketches
from salesvane.jobs.report_pack import write_report_pack
from salesvane.jobs.sales_fact import build_sales_fact
from salesvane.jobs.segment_history import update_segment_history
from salesvane.jobs.validation import validate_sources
from salesvane.models.category_propensity import (
    fit_category_propensity,
    score_category_propensity,
)
from salesvane.models.clusters import fit_customer_clusters, score_customer_clusters
from salesvane.models.customer_value import fit_customer_value, score_customer_value
from salesvane.models.lapse_risk import fit_lapse_risk, score_lapse_risk
from salesvane.models.recommendations import fit_recommendations
from salesvane.models.store import ModelRun
from salesvane.models.territory_forecast import fit_territory_forecast
from salesvane.plans.allocation import DEFAULT_BUDGET
from salesvane.queries import discover_queries
from salesvane.session import build_session
from salesvane.sources import folders
from salesvane.sources.tables import SalesTables
from salesvane.streaming.first_purchases import FirstPurchaseStream
from salesvane.streaming.job import DEFAULT_FILES_PER_BATCH
from salesvane.streaming.order_state import OrderStateStream
from salesvane.streaming.spells import SpellStream
from salesvane.streaming.totals import (
    AccountMetricsStream,
    DailyRevenueStream,
    ProductRevenueStream,
)

FIT_FUNCTIONS = {
    "clusters": fit_customer_clusters,
    "lapse-risk": fit_lapse_risk,
    "customer-value": fit_customer_value,
    "category-propensity": fit_category_propensity,
    "recommendations": fit_recommendations,
    "territory-forecast": fit_territory_forecast,
}
SCORE_FUNCTIONS = {
    "clusters": score_customer_clusters,
    "lapse-risk": score_lapse_risk,
    "customer-value": score_customer_value,
    "category-propensity": score_category_propensity,
}
STREAMING_JOBS = {
    "product-revenue": ProductRevenueStream,
    "account-metrics": AccountMetricsStream,
    "daily-revenue": DailyRevenueStream,
    "order-state": OrderStateStream,
    "first-purchases": FirstPurchaseStream,
    "spells": SpellStream,
}


def _reports(tables: SalesTables, args: argparse.Namespace) -> None:
    """Write the six reports, or finish a run that was stopped."""
    sizes = write_report_pack(
        tables.spark, args.input, args.output, args.as_of, args.budget
    )
    sizes.show(truncate=False)


def _query(tables: SalesTables, args: argparse.Namespace) -> None:
    """Run a ready-made query; write its rows, or without --output show the first ones."""
    result = discover_queries()[args.name](tables.spark, args.input)
    if args.output is None:
        result.show(50, truncate=False)
        return
    with folders.publish(tables.spark, args.output) as draft:
        result.write.parquet(draft)


def _validate(tables: SalesTables, args: argparse.Namespace) -> None:
    """Check the source tables and write the offending rows."""
    validate_sources(tables, args.output).show(50, truncate=False)


def _fact(tables: SalesTables, args: argparse.Namespace) -> None:
    """Build the line-level sales table and its quarantine."""
    build_sales_fact(tables, args.output)


def _sketches(tables: SalesTables, args: argparse.Namespace) -> None:
    """Write distinct-count sketches per territory and year."""
    write_reach_sketches(tables, args.output)


def _merge(tables: SalesTables, args: argparse.Namespace) -> None:
    """Apply the change feed to the order ledger, account figures and product revenue."""
    changes = tables.order_changes
    ledger = OrderLedger(tables.spark, f"{args.output}/ledger")
    ledger.load(tables.sales_orders)
    ledger.apply(changes)
    refresh_account_figures(tables, ledger, f"{args.output}/account_figures")
    restate_product_revenue(tables, ledger, f"{args.output}/product_revenue")


def _history(tables: SalesTables, args: argparse.Namespace) -> None:
    """Extend the history of customer segments to new cut-off days."""
    update_segment_history(tables, args.output, args.cut_offs)


def _fit(tables: SalesTables, args: argparse.Namespace) -> None:
    """Fit a model as of a day, and write it with its predictions and quality."""
    FIT_FUNCTIONS[args.model](tables, args.day, args.output)


def _score(tables: SalesTables, args: argparse.Namespace) -> None:
    """Apply a fitted model to the customers as they stand on a day."""
    scores = SCORE_FUNCTIONS[args.model](
        tables, ModelRun(tables.spark, args.fitted), args.day
    )
    with folders.publish(tables.spark, args.output) as draft:
        scores.write.parquet(draft)


def _stream(tables: SalesTables, args: argparse.Namespace) -> None:
    """Run a streaming job until it has caught up, or with --every until it is stopped."""
    job = STREAMING_JOBS[args.job](
        tables.spark, args.input, args.output, args.files_per_batch
    )
    job.start(args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="salesvane", description="Sales analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "required": True}

    def command(run: Callable, needs_output: bool = True) -> argparse.ArgumentParser:
        options = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        options.add_argument(
            "--input", required=True, help="folder of the source tables"
        )
        options.add_argument(
            "--output", required=needs_output, help="folder to write to"
        )
        options.set_defaults(run=run)
        return options

    reports = command(_reports)
    reports.add_argument(
        "--as-of", help="the day from which recency is measured", **day
    )
    reports.add_argument("--budget", type=Decimal, default=DEFAULT_BUDGET)
    command(_query, needs_output=False).add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )
    for job in (_validate, _fact, _sketches, _merge):
        command(job)
    command(_history).add_argument("--cut-offs", nargs="+", **day)
    fit = command(_fit)
    fit.add_argument("model", choices=FIT_FUNCTIONS)
    fit.add_argument(
        "--day", help="the first day held out; for clusters, the as-of day", **day
    )
    score = command(_score)
    score.add_argument("model", choices=SCORE_FUNCTIONS)
    score.add_argument("--fitted", required=True, help="the output folder of a fit")
    score.add_argument("--day", **day)
    stream = command(_stream)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("--every", metavar="INTERVAL", help='such as "1 minute"')
    stream.add_argument("--files-per-batch", type=int, default=DEFAULT_FILES_PER_BATCH)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        queries = sorted(discover_queries().items())
        print(
            "\n".join(f"{name:36} {inspect.getdoc(query)}" for name, query in queries)
        )
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("salesvane").setLevel(logging.INFO)
    args.run(SalesTables.from_folder(build_session(), args.input), args)
