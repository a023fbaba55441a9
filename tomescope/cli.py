"""Run a job on a folder of input tables and a warehouse, or show the result of a predefined query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tomescope.jobs import (
    experiments,
    ingestion,
    layers,
    pricing,
    refresh,
    reports,
    text_risk,
)
from tomescope.models.experiments import COMPARED_MODELS
from tomescope.models.network import TrainingSettings
from tomescope.models.price import BoostedTrees, TrainingLayout, Regressor
from tomescope.models.training import SHARDS
from tomescope.models.tuning import FULL_GRID, Grid
from tomescope.plans.catalog import discover_queries
from tomescope.session import build_session
from tomescope.sources import archive
from tomescope.sources.tables import (
    ITEM_RESPONSES,
    RAW_LISTINGS,
    SEARCH_HITS,
    STOP_WORDS,
    InputTable,
)
from tomescope.sources.warehouse import Warehouse
from tomescope.streaming import listings, monitoring


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed arguments for one CLI invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def booster(self) -> BoostedTrees:
        return BoostedTrees(
            self.args.trees,
            learning_rate=self.args.learning_rate,
            layout=TrainingLayout(self.args.shards),
        )

    @property
    def compared_models(self) -> list[Regressor]:
        return [
            replace(model, layout=replace(model.layout, shards=self.args.shards))
            for model in COMPARED_MODELS
        ]

    def read(self, table: InputTable) -> DataFrame:
        return table.read(self.spark, self.args.data)

    def read_stream(self, table: InputTable) -> DataFrame:
        return table.read_stream(self.spark, self.args.data)


Action = Callable[[Run], DataFrame | None]

OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder with the input tables, each as NAME.parquet",
    },
    "--warehouse": {"required": True, "help": "folder for tables, models and reports"},
    "--trees": {
        "type": int,
        "default": BoostedTrees.trees,
        "help": "number of boosted trees",
    },
    "--learning-rate": {
        "type": float,
        "default": BoostedTrees.learning_rate,
        "help": "step size of the boosting",
    },
    "--shards": {
        "type": int,
        "default": SHARDS,
        "help": "fewest tasks per training pass; large tables get more",
    },
    "--batch-size": {
        "type": int,
        "default": TrainingSettings.batch_size,
        "help": "rows per network step, all shards",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip stages that were built from the current input",
    },
    "--largest-errors": {"action": "store_true", "help": "log the ten largest errors"},
    "--full-grid": {
        "action": "store_true",
        "help": "try all 432 combinations instead of 8",
    },
    "--network": {
        "action": "store_true",
        "help": "use the two-branch network, not the logistic model",
    },
    "--folder": {"required": True, "help": "folder with one JSON file per listing"},
    "--run-id": {
        "type": int,
        "required": True,
        "help": "the run that these files belong to",
    },
    "--interval": {
        "help": "keep running with this trigger, such as '1 minute'; by default drain and stop"
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its start"
    },
    "item_ids": {"nargs": "+", "metavar": "item_id"},
    "job": {"choices": ["listings", "new-ids", "alerts", "health"]},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "see the 'queries' command",
    },
}
BOOSTER_OPTIONS = ("--trees", "--learning-rate", "--shards")
COMMANDS: dict[str, tuple[Action, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Action], Action]:
    def register(action: Action) -> Action:
        COMMANDS[name] = (action, options)
        return action

    return register


@command("run", "--data", "--warehouse", *BOOSTER_OPTIONS, "--resume")
def _run_pipeline(run: Run) -> DataFrame:
    """Ingest new data, rebuild the fact table, and train the price model and the text classifier."""
    return refresh.ingest_to_models(
        run.args.data, run.warehouse, run.booster, run.args.resume
    )


@command("refresh", "--data", "--warehouse", *BOOSTER_OPTIONS, "--resume")
def _refresh(run: Run) -> DataFrame:
    """Build and validate the fact table, then prepare features and train and evaluate the price model."""
    return refresh.full_refresh(
        run.args.data, run.warehouse, run.booster, run.args.resume
    )


@command("ingest", "--data", "--warehouse")
def _ingest(run: Run) -> None:
    """Back up and load every run that is new or has late-arriving responses."""
    ingestion.ingest(run.args.data, run.warehouse)


@command("upsert", "--data", "--warehouse")
def _upsert(run: Run) -> None:
    """Upsert valid responses from all runs into the stored listings."""
    ingestion.import_listings(run.read(RAW_LISTINGS), run.warehouse)
    ingestion.upsert_fetches(run.read(ITEM_RESPONSES), run.warehouse)


@command("upsert-files", "--folder", "--run-id", "--warehouse")
def _upsert_files(run: Run) -> None:
    """Upsert a folder of item documents into the stored listings."""
    ingestion.upsert_fetches(
        archive.read_document_files(run.spark, run.args.folder, run.args.run_id),
        run.warehouse,
    )


@command("mart", "--data", "--warehouse")
def _rebuild_mart(run: Run) -> None:
    """Rebuild and validate the fact table from the ingested listings, or from raw listings if there are none."""
    source = layers.listing_source(run.args.data, run.warehouse)
    layers.publish_mart(source.latest, run.warehouse, source.version)


@command("update-mart", "--warehouse")
def _update_mart(run: Run) -> None:
    """Incrementally refresh the fact table, reprocessing only the stored listings that changed."""
    layers.refresh_mart(run.warehouse)


@command("compact", "--warehouse")
def _compact(run: Run) -> None:
    """Compact every keyed table by merging its change sets into its base data."""
    for table in run.warehouse.keyed_tables():
        if table.exists():
            table.compact()


@command("profile", "--warehouse")
def _profile(run: Run) -> DataFrame:
    """Write the exploratory reports on the fact table."""
    return reports.profile_mart(run.warehouse)


@command("audit", "--data", "--warehouse")
def _audit(run: Run) -> DataFrame:
    """Archive the item documents and summarise their aspects."""
    return reports.audit_aspects(run.read(ITEM_RESPONSES), run.warehouse)


@command("document", "item_ids", "--warehouse")
def _show_documents(run: Run) -> None:
    """Print the archived documents for the given listings."""
    for row in archive.find_documents(
        run.spark, run.warehouse.archive.path(), run.args.item_ids
    ).collect():
        print(row["payload"])


@command("features", "--warehouse")
def _build_features(run: Run) -> None:
    """Validate and save the price model's train and test sets."""
    pricing.prepare_feature_sets(run.warehouse)


@command("train", "--warehouse", *BOOSTER_OPTIONS)
def _train(run: Run) -> None:
    """Train and save the price model, with its test predictions."""
    pricing.train_model(run.warehouse, run.booster)


@command("evaluate", "--warehouse", "--largest-errors")
def _evaluate(run: Run) -> DataFrame:
    """Write the price model's metrics and diagnostics as JSON."""
    return pricing.evaluate_model(run.warehouse, run.args.largest_errors)


@command("explain", "--warehouse")
def _explain(run: Run) -> DataFrame:
    """Write the saved price model's feature importance and what-if reports, without refitting it."""
    return pricing.explain_model(run.warehouse).orderBy("gain_pct", ascending=False)


@command("diagnose", "item_ids", "--warehouse")
def _diagnose(run: Run) -> DataFrame:
    """Show the price model's prediction and error for the given test listings."""
    return pricing.diagnose(run.warehouse, run.args.item_ids)


@command("appraise", "--data", "--warehouse")
def _appraise(run: Run) -> None:
    """Flag the fetched listings and predict their prices with the saved model."""
    pricing.appraise(run.read(ITEM_RESPONSES), run.warehouse)


@command("compare", "--warehouse", "--shards")
def _compare(run: Run) -> DataFrame:
    """Compare linear, random-forest and boosted price models."""
    return experiments.compare_models(run.warehouse, run.compared_models)


@command("per-volume", "--warehouse", "--shards")
def _evaluate_per_volume(run: Run) -> None:
    """Compare price per volume with total price as the model target."""
    experiments.try_per_volume_target(run.warehouse, run.compared_models)


@command("unseen-locations", "--warehouse", *BOOSTER_OPTIONS)
def _evaluate_unseen_locations(run: Run) -> None:
    """Evaluate the price model on countries held out from training."""
    experiments.hold_out_locations(run.warehouse, run.booster)


@command("tune", "--warehouse", "--trees", "--shards", "--full-grid")
def _tune(run: Run) -> DataFrame:
    """Cross-validate the boosted model's hyperparameters, then refit and evaluate the best candidate."""
    grid = replace(
        FULL_GRID if run.args.full_grid else Grid(),
        trees=run.args.trees,
        layout=TrainingLayout(run.args.shards),
    )
    return experiments.tune_model(run.warehouse, grid).ranking.orderBy("score_rank")


@command("train-text", "--data", "--warehouse", "--network", "--shards", "--batch-size")
def _train_text(run: Run) -> None:
    """Fit and save the vocabularies and a text risk classifier, using the ingested listings if available."""
    source = layers.listing_source(run.args.data, run.warehouse)
    stop_words_df = run.read(STOP_WORDS)
    if run.args.network:
        vectors = text_risk.prepare_vectors(
            text_risk.split_corpus(source.rows), stop_words_df, run.warehouse
        )
        settings = TrainingSettings(
            batch_size=run.args.batch_size, shards=run.args.shards
        )
        text_risk.train_network(vectors, run.warehouse, settings)
    else:
        text_risk.train_on_listings(
            source.rows, stop_words_df, run.warehouse, source.version
        )


@command("classify", "--data", "--warehouse", "--network")
def _classify(run: Run) -> DataFrame:
    """Score the fetched listings with a saved text risk classifier."""
    responses_df = run.read(ITEM_RESPONSES)
    stop_words_df = run.read(STOP_WORDS)
    return text_risk.review_fetched_texts(
        responses_df, stop_words_df, run.warehouse, run.args.network
    )


@command("stream", "job", "--data", "--warehouse", "--interval")
def _stream(run: Run) -> None:
    """Start or resume a streaming job."""
    warehouse = run.warehouse
    interval = run.args.interval
    if run.args.job == "listings":
        ingestion.import_listings(run.read(RAW_LISTINGS), warehouse)
        query = listings.upsert_listings(
            run.read_stream(ITEM_RESPONSES), warehouse, interval
        )
    elif run.args.job == "new-ids":
        query = listings.discover_listings(
            run.read_stream(SEARCH_HITS), run.read(RAW_LISTINGS), warehouse, interval
        )
    elif run.args.job == "alerts":
        query = monitoring.start_alert_stream(
            run.read_stream(ITEM_RESPONSES), warehouse, interval
        )
    else:
        query = monitoring.start_health_stream(
            run.read_stream(ITEM_RESPONSES), warehouse, interval
        )
    query.awaitTermination()


@command("query", "name", "--data", "--output")
def _query(run: Run) -> DataFrame | None:
    """Run a predefined query."""
    result_df = discover_queries()[run.args.name](run.spark, run.args.data)
    return result_df.write.parquet(run.args.output) if run.args.output else result_df


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tomescope", description=__doc__)
    parser.add_argument(
        "--spark-log-level",
        default="WARN",
        help="how much Spark itself logs (default: WARN)",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (action, options) in COMMANDS.items():
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    commands.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tomescope").setLevel(logging.INFO)
    action, _ = COMMANDS[args.command]
    spark = SparkSession.getActiveSession() or build_session(
        settings={"spark.log.level": args.spark_log_level}
    )
    result_df = action(Run(spark, args))
    if result_df is not None:
        result_df.show(truncate=60)
