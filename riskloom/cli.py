"""Run batch jobs, streaming jobs and predefined queries from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import (
    end_to_end,
    explanation,
    exploration,
    ingestion,
    preparation,
    reporting,
    training,
    updates,
)
from riskloom.models.fitting import NEIGHBOUR_RECALL
from riskloom.models.presets import (
    CARD,
    FEATURES,
    GRIDS,
    SHOP,
    TRAINING_TABLES,
    grid_points,
)
from riskloom.models.trees import NoTreesError
from riskloom.plans.combine import union_tagged
from riskloom.queries import catalog
from riskloom.session import build_session
from riskloom.sources.tables import (
    MissingColumnsError,
    table_path,
    write_csv,
    write_table,
)
from riskloom.streaming import cards as card_streams
from riskloom.streaming import ingestion as file_streams
from riskloom.streaming import purchases as purchase_streams
from riskloom.streaming import scoring
from riskloom.streaming.runtime import TriggerConfig

# Jobs that only take paths. Their parameter names become the CLI option names.
BATCH_JOBS = {
    "ingest-purchases": ingestion.ingest_purchases,
    "ingest-ranges": ingestion.ingest_ip_ranges,
    "clean-purchases": preparation.clean_purchase_table,
    "clean-cards": preparation.clean_card_table,
    "features": preparation.build_shop_features,
    "explore-shop": exploration.explore_shop,
    "explore-cards": exploration.explore_cards,
    "merge-updates": updates.merge_updates,
    "refresh-features": updates.refresh_activity_features,
    "publish": reporting.publish_logged_run,
    "backtest-rules": reporting.backtest_rules,
    "end-to-end": end_to_end.train_and_explain_shop,
}
# Jobs that run on a dataset's prepared table and take no job-specific options.
MODEL_JOBS = {
    "tune-by-stopping": training.tune_by_stopping,
    "train-by-stopping": training.train_and_compare_by_stopping,
    "compare-rebalancing": training.compare_rebalancing,
}
STREAMING_JOBS = {
    "stream-purchase-files": file_streams.ingest_purchases,
    "stream-purchase-scores": scoring.purchase_scores,
    "stream-distinct-cards": card_streams.distinct_payments,
    "stream-card-alerts": card_streams.model_alerts,
    "stream-rule-alerts": purchase_streams.rule_alerts,
    "stream-device-profiles": purchase_streams.device_profiles,
    "stream-country-rates": purchase_streams.country_fraud_rates,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"riskloom {options.command}"
    )
    try:
        options.run(spark, options).show()
    except (
        FileNotFoundError,
        FileExistsError,
        MissingColumnsError,
        NoTreesError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, func: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(func).replace("``", "")
        return subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )

    for name, job in BATCH_JOBS.items():
        _add_batch_job(add_command(name, job), job)
    _add_training_set_command(
        add_command("training-set", preparation.build_training_set)
    )
    _add_train_command(add_command("train", training.train_and_compare))
    _add_refit_command(add_command("refit", training.refit_and_select))
    _add_refit_and_explain_command(
        add_command("refit-and-explain", end_to_end.refit_and_explain)
    )
    for name, job in MODEL_JOBS.items():
        _add_model_job(add_command(name, job), job)
    _add_score_command(add_command("score", explanation.score_table))
    _add_explain_command(add_command("explain", explanation.explain_model))
    for name, job in STREAMING_JOBS.items():
        _add_streaming_job(add_command(name, job), job)
    _add_query_command(add_command("query", _run_query))
    return parser


def _add_path_arguments(parser: argparse.ArgumentParser, job: Callable) -> list[str]:
    """Add an option for each of the job's path parameters, and return their names."""
    path_params = [
        p
        for p in inspect.signature(job).parameters.values()
        if p.annotation in (str, str | None)
    ]
    for param in path_params:
        parser.add_argument(
            f"--{param.name}", metavar="PATH", required=param.annotation is str
        )
    return [param.name for param in path_params]


def _add_batch_job(parser: argparse.ArgumentParser, job: Callable) -> None:
    path_args = _add_path_arguments(parser, job)
    parser.set_defaults(
        run=lambda spark, options: job(
            spark, *(getattr(options, name) for name in path_args)
        )
    )


def _add_streaming_job(parser: argparse.ArgumentParser, job: Callable) -> None:
    path_args = _add_path_arguments(parser, job)
    parser.add_argument(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )
    parser.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )
    parser.add_argument(
        "--format",
        choices=["csv", "parquet"],
        help="by default that of a file that has landed",
    )
    parser.add_argument(
        "--columns", nargs="+", help="the CSV header, if no file has landed yet"
    )

    def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
        config = TriggerConfig(
            options.interval,
            options.max_files,
            file_format=options.format,
            columns=options.columns,
        )
        return job(
            spark, *(getattr(options, name) for name in path_args), config
        ).finish()

    parser.set_defaults(run=run)


def _set_per_dataset_handler(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Configure the command to run ``job(spark, options, dataset, table)`` for one or both datasets."""
    parser.add_argument("--dataset", choices=[SHOP, CARD, "both"], default="both")
    parser.add_argument(
        "--tables",
        metavar="PATH",
        required=True,
        help="the output of 'features' and 'clean-cards'",
    )
    parser.add_argument("--output", metavar="PATH", required=True)

    def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
        datasets = [SHOP, CARD] if options.dataset == "both" else [options.dataset]
        results = {
            name: job(
                spark, options, name, table_path(options.tables, TRAINING_TABLES[name])
            ).drop("dataset")
            for name in datasets
        }
        return union_tagged(results, "dataset")

    parser.set_defaults(run=run)


def _resolve_dataset_path(path: str | None, dataset: str) -> str | None:
    return path and path.replace("{dataset}", dataset)


def _add_training_set_command(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--method", choices=["smote", "undersample", "smoteenn"], default="smote"
    )

    def job(
        spark: SparkSession, options: argparse.Namespace, dataset: str, table: str
    ) -> DataFrame:
        layout = TRAINING_TABLES[dataset]
        output = f"{options.output}/{dataset}"
        return preparation.build_training_set(
            spark, table, layout, FEATURES[dataset], output, options.method
        )

    _set_per_dataset_handler(parser, job)


def _add_train_command(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--quick", action="store_true", help="train on a sample of a tenth of the rows"
    )
    parser.add_argument(
        "--model",
        action="append",
        choices=GRIDS,
        default=[],
        help="train only these candidates",
    )
    parser.add_argument(
        "--neighbour-recall",
        type=float,
        default=NEIGHBOUR_RECALL,
        help="for SMOTE; 1 is exact",
    )

    def job(
        spark: SparkSession, options: argparse.Namespace, dataset: str, table: str
    ) -> DataFrame:
        recall = options.neighbour_recall if options.neighbour_recall < 1 else None
        grid = [
            point.with_preparation(neighbour_recall=recall)
            for point in grid_points(dataset, *options.model)
        ]
        return training.train_and_compare(
            spark, table, dataset, options.output, options.quick, grid
        )

    _set_per_dataset_handler(parser, job)


def _add_model_job(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _set_per_dataset_handler(
        parser,
        lambda spark, options, dataset, table: job(
            spark, table, dataset, options.output
        ),
    )


def _add_searches_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--searches",
        metavar="PATH",
        help="a search log; {dataset} stands for the data set",
    )


def _add_refit_and_explain_command(parser: argparse.ArgumentParser) -> None:
    _add_searches_argument(parser)

    def job(
        spark: SparkSession, options: argparse.Namespace, dataset: str, table: str
    ) -> DataFrame:
        log_path = _resolve_dataset_path(options.searches, dataset)
        return end_to_end.refit_and_explain(
            spark, table, dataset, log_path, options.output
        )

    _set_per_dataset_handler(parser, job)


def _add_refit_command(parser: argparse.ArgumentParser) -> None:
    _add_searches_argument(parser)
    parser.add_argument("--select-on", choices=["test", "cv"], default="test")

    def job(
        spark: SparkSession, options: argparse.Namespace, dataset: str, table: str
    ) -> DataFrame:
        log_path = _resolve_dataset_path(options.searches, dataset)
        return training.refit_and_select(
            spark, table, dataset, log_path, options.output, options.select_on == "test"
        )

    _set_per_dataset_handler(parser, job)


def _add_models_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--models",
        metavar="PATH",
        required=True,
        help="a model; {dataset} stands for the data set",
    )


def _add_score_command(parser: argparse.ArgumentParser) -> None:
    _add_models_argument(parser)

    def job(
        spark: SparkSession, options: argparse.Namespace, dataset: str, table: str
    ) -> DataFrame:
        return explanation.score_table(
            spark,
            _resolve_dataset_path(options.models, dataset),
            dataset,
            table,
            options.output,
        )

    _set_per_dataset_handler(parser, job)


def _add_explain_command(parser: argparse.ArgumentParser) -> None:
    _add_models_argument(parser)
    parser.add_argument(
        "--chart-rows",
        type=int,
        default=explanation.CHART_ROWS,
        help="scatter points; 0 for all",
    )
    parser.add_argument(
        "--test-rows-only",
        action="store_true",
        help="for a model trained on this same table",
    )

    def job(
        spark: SparkSession, options: argparse.Namespace, dataset: str, table: str
    ) -> DataFrame:
        model_path = _resolve_dataset_path(options.models, dataset)
        chart_rows = options.chart_rows or None
        result = explanation.explain_model(
            spark,
            model_path,
            dataset,
            table,
            options.output,
            chart_rows,
            options.test_rows_only,
        )
        return result.comparison

    _set_per_dataset_handler(parser, job)


def _add_query_command(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=sorted(catalog.get_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    parser.add_argument(
        "--tables", metavar="PATH", required=True, help="the folder of input tables"
    )
    parser.add_argument(
        "--output", metavar="PATH", help="store the whole result in this folder"
    )
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.set_defaults(run=_run_query)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a directory of tables."""
    result = catalog.get_queries()[options.name](spark, options.tables)
    if options.output and options.format == "parquet":
        return write_table(result, options.output, options.name)
    if options.output:
        write_csv(result, options.output, options.name)
    return result
