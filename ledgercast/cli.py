"""Command-line interface with one subcommand per job. Jobs exchange results through a shared workspace."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from ledgercast.domain import ENVELOPE_KEY
from ledgercast.errors import LedgercastError, MissingInputError
from ledgercast.functions.documents import redact_json_text
from ledgercast.ml import as_pipeline_model
from ledgercast.model import explain as explanations
from ledgercast.model.bundle import ModelBundle
from ledgercast.model.scoring import score_scenarios
from ledgercast.operators.drift import yearly_drift
from ledgercast.operators.envelopes import find_envelopes
from ledgercast.operators.prices import Market
from ledgercast.operators.relational import with_columns
from ledgercast.operators.reports import unnest_reports
from ledgercast.plans import (
    consolidation,
    coverage,
    datasets,
    forecasting,
    ingestion,
    training,
    tuning,
)
from ledgercast.plans import refresh as refreshing
from ledgercast.profiles import LABEL_HORIZON, LEVELS, PROFILES
from ledgercast.runtime import build_session, materialize
from ledgercast.sources.filesystem import Location
from ledgercast.sources.matrix_export import write_price_matrix
from ledgercast.sources.price_matrices import PriceMatrices
from ledgercast.sources.raw_folder import read_raw_folder, write_raw_folder
from ledgercast.sources.tables import SCHEMAS, read_table
from ledgercast.sources.ticker_file import load_tickers
from ledgercast.sources.workspace import Workspace
from ledgercast.streaming.ingestion import land_envelopes, watch_provider_health
from ledgercast.streaming.job import watch_folder
from ledgercast.streaming.prices import upsert_prices
from ledgercast.streaming.statements import track_latest_growth, upsert_statements

logger = logging.getLogger(__name__)

# Streaming jobs that depend only on their input, as target table -> (job factory, source table).
STREAMS = {
    "envelopes": (land_envelopes, "provider_attempts"),
    "provider-health": (watch_provider_health, "provider_attempts"),
    "statements": (upsert_statements, "raw_files"),
    "latest-growth": (track_latest_growth, "income_reports"),
    "prices": (upsert_prices, "price_downloads"),
}

OPTIONS = {
    "raw": {"required": True, "help": "folder of SNAPSHOT/TICKER/ENDPOINT.json files"},
    "attempts": {"required": True, "help": "Parquet table of the fetcher's attempts"},
    "prices": {"help": "Parquet table of price downloads"},
    "matrices": {
        "required": True,
        "help": "one wide price file, or a folder of ID.csv and ID@TICKER.csv files",
    },
    "output": {"required": True, "help": "where to write; it must not exist yet"},
    "scenarios": {"required": True, "help": "Parquet table of feature overrides"},
    "snapshot": {
        "help": "default: today's date (UTC) when ingesting, otherwise the latest snapshot"
    },
    "profile": {"choices": list(PROFILES), "default": "full"},
    "period": {"choices": ["quarterly", "quarter", "annual"], "default": "quarterly"},
    "tickers": {"nargs": "+", "help": "tickers in any case"},
    "ticker-file": {"help": "text file with one ticker per line"},
    "known-by": {
        "type": date.fromisoformat,
        "help": "use only reports that were public on this day",
    },
    "horizon": {
        "type": int,
        "default": LABEL_HORIZON,
        "help": "sessions that the label looks ahead",
    },
    "levels": {
        "type": float,
        "nargs": "+",
        "default": LEVELS,
        "help": "quantile levels to train, ascending",
    },
    "leaves": {
        "type": int,
        "nargs": "+",
        "default": (2, 8, 31),
        "help": "the numbers of leaves per tree to try",
    },
    "rounds": {"type": int, "default": 100, "help": "trees per level"},
    "folds": {
        "type": int,
        "default": 3,
        "help": "into how many spans of time the newer half of the rows is divided",
    },
    "kind": {
        "choices": list(STREAMS),
        "required": True,
        "help": "which table to keep current",
    },
    "landing": {
        "required": True,
        "help": "folder in which the input's Parquet files land",
    },
    "files-per-batch": {"type": int, "default": 1000},
    "follow": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every interval such as '5 minutes'",
    },
    "overwrite": {
        "action": "store_true",
        "help": "fetch again even where the stored envelope is valid",
    },
    "start-over": {
        "action": "store_true",
        "help": "also run the stages that have finished before",
    },
}


def import_raw(workspace: Workspace, args: argparse.Namespace) -> None:
    """Import a folder of JSON envelopes into the envelope store."""
    snapshots = [args.snapshot] if args.snapshot else None
    # Redact API keys first, since a checkpoint would write them to shared storage.
    files = with_columns(
        read_raw_folder(workspace.spark, args.raw, snapshots),
        file_text=redact_json_text("file_text"),
    )
    workspace.envelopes.import_envelopes(find_envelopes(materialize(files)))


def consolidate_raw(workspace: Workspace, args: argparse.Namespace) -> None:
    """Rewrite a raw folder in a uniform layout with API keys redacted, and report the outcome for each file."""
    outcomes = consolidation.consolidate_raw_folder(
        workspace.spark, args.raw, args.output
    )
    report = workspace.reports("files", _today()).write("consolidation", outcomes)
    for outcome, n_files in report.groupBy("outcome").count().collect():
        logger.info("%s: %d files", outcome, n_files)


def export_raw(workspace: Workspace, args: argparse.Namespace) -> None:
    """Export the envelope store, or a single snapshot, to a new folder of JSON envelopes."""
    store = workspace.envelopes
    snapshots = [args.snapshot] if args.snapshot else None
    logger.info("wrote %d files", write_raw_folder(store.as_files(snapshots), args.raw))
    _report_excluded_rows(
        workspace,
        "unexported_envelopes",
        store.unexportable(snapshots).select(*ENVELOPE_KEY),
    )


def import_prices(workspace: Workspace, args: argparse.Namespace) -> None:
    """Import one or more wide date-by-ticker CSV files into a new table of price downloads."""
    source = Location(workspace.spark, args.matrices)
    find_matrices = (
        PriceMatrices.in_file
        if source.exists() and source.is_file()
        else PriceMatrices.in_folder
    )
    matrices = find_matrices(workspace.spark, args.matrices)
    _report_excluded_rows(workspace, "unread_price_files", matrices.problems())
    logger.info(
        "imported %d prices",
        matrices.import_into(args.prices or f"{workspace.root}/prices").count(),
    )


def export_prices(workspace: Workspace, args: argparse.Namespace) -> None:
    """Export all cleaned prices to one wide CSV file, with a row per trading session and a column per ticker."""
    market = _required_market(workspace, args)
    write_price_matrix(
        market, read_table(workspace.spark, "price_downloads", args.prices), args.output
    )


def pending(workspace: Workspace, args: argparse.Namespace) -> None:
    """Write the list of pending requests for the fetcher."""
    snapshot = args.snapshot or _today()
    requests = ingestion.work_list(
        workspace, snapshot, overwrite=args.overwrite, **_ingestion_options(args)
    )
    workspace.reports("ingestion", snapshot).write("pending_requests", requests)


def ingest(workspace: Workspace, args: argparse.Namespace) -> None:
    """Store the best provider response for every request that has no valid envelope yet."""
    attempts = read_table(workspace.spark, "provider_attempts", args.attempts)
    options = _ingestion_options(args) | {"overwrite": args.overwrite}
    ingestion.ingest(
        workspace, attempts, args.snapshot or _today(), **options
    ).raise_if_failed()


def build_dataset(workspace: Workspace, args: argparse.Namespace) -> None:
    """Build a labelled dataset from a snapshot's statements and the price data."""
    snapshot = _snapshot(workspace, args)
    market = _required_market(workspace, args)
    profile = replace(PROFILES[args.profile], horizon=args.horizon)
    envelopes = workspace.envelopes.read([snapshot])
    dataset = datasets.build_dataset(
        workspace, envelopes, market, snapshot, profile, args.period
    )
    logger.info(
        "the %s dataset of snapshot %s has %d rows",
        profile.name,
        snapshot,
        dataset.count(),
    )


def audit(workspace: Workspace, args: argparse.Namespace) -> None:
    """Report where each company's data is dropped, sparse or stale between the ticker list and a snapshot's dataset."""
    snapshot = _snapshot(workspace, args)
    market = _required_market(workspace, args)
    universe = load_tickers(workspace.spark, args.tickers or (), args.ticker_file)
    envelopes = workspace.envelopes.read([snapshot])
    profile = PROFILES[args.profile]
    company_coverage = coverage.coverage_audit(
        universe, envelopes, market, snapshot, profile, args.period
    )
    workspace.reports(args.profile, snapshot).write(
        "company_coverage", company_coverage
    )


def drift(workspace: Workspace, args: argparse.Namespace) -> None:
    """Report each year's feature and label drift relative to all earlier years."""
    snapshot = _snapshot(workspace, args)
    profile = PROFILES[args.profile]
    statements = materialize(
        datasets.load_snapshot_statements(
            workspace.envelopes.read([snapshot]), snapshot, args.period
        )
    )
    panel = materialize(
        datasets.build_labelled_panel(
            statements, _required_market(workspace, args), profile
        )
    )
    drift_report = yearly_drift(panel, [*profile.features, profile.label])
    workspace.reports(args.profile, snapshot).write("feature_drift", drift_report)


def train(workspace: Workspace, args: argparse.Namespace) -> None:
    """Train, validate and save the quantile models for a snapshot."""
    profile = replace(
        PROFILES[args.profile], horizon=args.horizon, levels=tuple(args.levels)
    )
    training.train(workspace, _snapshot(workspace, args), profile)


def tune(workspace: Workspace, args: argparse.Namespace) -> None:
    """Tune tree size with time-series cross-validation, and save the best model for the snapshot."""
    profile = replace(
        PROFILES[args.profile], horizon=args.horizon, levels=tuple(args.levels)
    )
    snapshot = _snapshot(workspace, args)
    candidates = [replace(profile.boosting, max_leaves=n) for n in args.leaves]
    dataset = workspace.datasets.read(profile.name, snapshot)
    result = tuning.tune(
        dataset, profile, snapshot, candidates, args.rounds, args.folds
    )
    workspace.models.save(result.bundle)
    workspace.reports(profile.name, snapshot).write("tuning", result.scores)


def package(workspace: Workspace, args: argparse.Namespace) -> None:
    """Save a snapshot's model as a standalone Spark ML pipeline that cleans, imputes and scores feature rows."""
    as_pipeline_model(
        workspace.models.load(args.profile, _snapshot(workspace, args))
    ).save(args.output)


def predict(workspace: Workspace, args: argparse.Namespace) -> None:
    """Forecast each company's return from its latest statements."""
    snapshot = _snapshot(workspace, args)
    bundle = workspace.models.load(args.profile, snapshot)
    forecasts = forecasting.forecast(
        _build_latest_features(workspace, snapshot, args), bundle, _levels(bundle)
    )
    forecasting.publish_forecasts(workspace.reports(args.profile, snapshot), forecasts)


def explain(workspace: Workspace, args: argparse.Namespace) -> None:
    """Report the features that contribute most to each company's median forecast."""
    snapshot = _snapshot(workspace, args)
    bundle = workspace.models.load(args.profile, snapshot)
    contributions = explanations.feature_contributions(
        _build_latest_features(workspace, snapshot, args), bundle, ["ticker"]
    )
    workspace.reports(args.profile, snapshot).write(
        "top_drivers", explanations.top_drivers(contributions)
    )


def what_if(workspace: Workspace, args: argparse.Namespace) -> None:
    """Report how each company's forecast changes under each scenario."""
    snapshot = _snapshot(workspace, args)
    bundle = workspace.models.load(args.profile, snapshot)
    scenarios = read_table(workspace.spark, "scenarios", args.scenarios)
    scored = score_scenarios(
        _build_latest_features(workspace, snapshot, args),
        bundle,
        scenarios,
        _levels(bundle),
    )
    workspace.reports(args.profile, snapshot).write("scenarios", scored)


def export_statements(workspace: Workspace, args: argparse.Namespace) -> None:
    """Write one CSV per company and statement."""
    snapshot = _snapshot(workspace, args)
    reports = unnest_reports(workspace.envelopes.read([snapshot]), [args.period])
    workspace.exports(snapshot, args.period).write(reports)


def refresh(workspace: Workspace, args: argparse.Namespace) -> None:
    """Ingest, build the dataset, train and forecast, resuming after the last completed stage."""
    attempts = read_table(workspace.spark, "provider_attempts", args.attempts)
    options = _ingestion_options(args) | {
        "profile": PROFILES[args.profile],
        "start_over": args.start_over,
    }
    refreshing.refresh(
        workspace,
        attempts,
        _required_market(workspace, args),
        args.snapshot or _today(),
        **options,
    )


def stream(workspace: Workspace, args: argparse.Namespace) -> None:
    """Incrementally update a table as files arrive, resuming from the stream's last checkpoint."""
    build_job, source_table = STREAMS[args.kind]
    input_stream = watch_folder(
        workspace.spark, args.landing, SCHEMAS[source_table], args.files_per_batch
    )
    job_kwargs = {"store": workspace.envelopes} if build_job is land_envelopes else {}
    job = build_job(input_stream, f"{workspace.root}/streams/{args.kind}", **job_kwargs)
    if args.follow:
        job.follow(args.follow).awaitTermination()
    else:
        job.catch_up()


_INGESTING = ("snapshot", "tickers", "ticker-file", "period")
_FORECASTING = ("snapshot", "profile", "period", "prices", "tickers", "known-by")
COMMANDS = {
    import_raw: ("raw", "snapshot"),
    consolidate_raw: ("raw", "output"),
    export_raw: ("raw", "snapshot"),
    import_prices: ("matrices", "prices"),
    export_prices: ("prices", "output"),
    pending: (*_INGESTING, "overwrite"),
    ingest: ("attempts", *_INGESTING, "overwrite"),
    build_dataset: ("prices", "snapshot", "profile", "period", "horizon"),
    audit: ("prices", *_INGESTING, "profile"),
    drift: ("prices", "snapshot", "profile", "period"),
    train: ("snapshot", "profile", "horizon", "levels"),
    tune: ("snapshot", "profile", "horizon", "levels", "leaves", "rounds", "folds"),
    package: ("snapshot", "profile", "output"),
    predict: _FORECASTING,
    explain: _FORECASTING,
    what_if: ("scenarios", *_FORECASTING),
    export_statements: ("snapshot", "period"),
    refresh: ("attempts", "prices", *_INGESTING, "profile", "start-over"),
    stream: ("kind", "landing", "files-per-batch", "follow"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code: 0 on success, or 1 after logging a ``LedgercastError``."""
    parser = argparse.ArgumentParser(prog="ledgercast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--workspace",
            required=True,
            help="the folder that holds all stores and reports",
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgercast").setLevel(logging.INFO)
    try:
        args.command(Workspace(build_session(), args.workspace), args)
    except LedgercastError as error:
        logger.error("%s", error)
        return 1
    return 0


def _today() -> str:
    return f"{datetime.now(UTC):%Y%m%d}"


def _snapshot(workspace: Workspace, args: argparse.Namespace) -> str:
    snapshot = args.snapshot or workspace.envelopes.latest_snapshot()
    if snapshot is None:
        raise MissingInputError(
            "the envelope store has no dated snapshot; ingest one or name one with --snapshot"
        )
    return snapshot


def _report_excluded_rows(
    workspace: Workspace, name: str, excluded_df: DataFrame
) -> None:
    if n_rows := excluded_df.count():
        workspace.reports("files", _today()).write(name, excluded_df)
        logger.warning("%d are left out; the report %s lists them", n_rows, name)


def _levels(bundle: ModelBundle) -> list[float]:
    """Return the quantile levels required for forecast bands, plus any others the model was trained for."""
    return sorted({*LEVELS, *bundle.quantiles})


def _ingestion_options(args: argparse.Namespace) -> dict:
    return {
        "tickers": args.tickers or (),
        "ticker_file": args.ticker_file,
        "period": args.period,
    }


def _required_market(workspace: Workspace, args: argparse.Namespace) -> Market:
    if args.prices is None:
        raise MissingInputError("this job needs prices; name their table with --prices")
    return Market.of(read_table(workspace.spark, "price_downloads", args.prices))


def _build_latest_features(
    workspace: Workspace, snapshot: str, args: argparse.Namespace
) -> DataFrame:
    return forecasting.latest_features(
        workspace.envelopes.read([snapshot]),
        snapshot,
        PROFILES[args.profile],
        prices=partial(_required_market, workspace, args) if args.prices else None,
        period=args.period,
        tickers=args.tickers,
        known_by=args.known_by,
    )
