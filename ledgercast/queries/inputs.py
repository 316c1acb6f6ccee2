"""Views of the input tables shared by multiple queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgercast.domain import INCOME_STATEMENT, PERIOD_KEY, STATEMENTS
from ledgercast.errors import MissingInputError
from ledgercast.model.bundle import ModelBundle, load_bundle
from ledgercast.operators import (
    envelopes,
    features,
    forecasts,
    prices,
    reports,
    statements,
)
from ledgercast.operators.relational import union_panels
from ledgercast.plans.datasets import build_labelled_panel
from ledgercast.profiles import Profile
from ledgercast.runtime import materialize, prepare_session, new_scratch_path
from ledgercast.sources.csv_files import ReportFolder
from ledgercast.sources.tables import FEED_TABLES, read_table, table_path
from ledgercast.sources.ticker_file import write_ticker_file
from ledgercast.sources.workspace import Workspace


class QueryInputs:
    """Access to the input tables in one folder, scoped to a single query."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = prepare_session(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, name, table_path(self.folder, name))

    @cached_property
    def scratch(self) -> str:
        """The scratch directory for this query's writes."""
        return new_scratch_path(self.spark, "query")

    @cached_property
    def workspace(self) -> Workspace:
        return Workspace(self.spark, f"{self.scratch}/workspace")

    @cached_property
    def report_folder(self) -> ReportFolder:
        return ReportFolder(self.spark, f"{self.scratch}/reports")

    @cached_property
    def ticker_options(self) -> dict:
        """Ingestion keyword arguments built from ``ticker_lines``: a ticker file and the tickers passed directly."""
        lines_df = self.table("ticker_lines")
        path = f"{self.scratch}/tickers"
        write_ticker_file(lines_df.where("origin = 'file'"), path)
        return {
            "tickers": lines_df.where("origin != 'file'").select("line_text"),
            "ticker_file": path,
        }

    def envelopes(self, snapshots: list[str] | None = None) -> DataFrame:
        """Return the envelopes in ``raw_files``, optionally filtered to the given snapshots."""
        return envelopes.find_envelopes(self.table("raw_files"), snapshots)

    def newest_snapshots(self, limit: int | None = None) -> list[str]:
        return envelopes.newest_snapshots(
            envelopes.select_envelope_files(self.table("raw_files")), limit
        )

    @cached_property
    def latest(self) -> list[str]:
        """The latest snapshot's name as a single-element list, or an empty list if there are no dated snapshots."""
        return self.newest_snapshots(1)

    @property
    def snapshot(self) -> str:
        """The latest snapshot's name, for jobs that require one. Raises ``MissingInputError`` if there is none."""
        if not self.latest:
            raise MissingInputError(
                "the raw files hold no snapshot with an eight-digit name"
            )
        return self.latest[0]

    def latest_envelopes(self) -> DataFrame:
        return self.envelopes(self.latest)

    def feed_versions(self, *endpoints: str) -> DataFrame:
        """Return all versions of the feed's reports for the given statement endpoints (all three by default)."""
        return reports.feed_versions(
            {
                endpoint: self.table(FEED_TABLES[endpoint])
                for endpoint in endpoints or STATEMENTS
            }
        )

    def feed_filings(self) -> DataFrame:
        """Return the filing timestamp of every feed row, including rows without a fiscal date."""
        return union_panels(
            self.table(name).select("filed_at") for name in FEED_TABLES.values()
        )

    def feed_statements(self) -> DataFrame:
        """Merge the feed's latest report versions into one row per company and period."""
        return statements.merge_statements(
            reports.get_latest_reports(self.feed_versions())
        )

    def feed_features(self, profile: Profile) -> DataFrame:
        """Compute the profile's statement features for every period in the feed."""
        return features.build_feature_panel(self.feed_statements(), profile)

    def feed_panel(self, profile: Profile) -> DataFrame:
        """Build a panel with all of the profile's features and its label for every period in the feed."""
        statements_df = self.feed_statements()
        # Without price features, a separate job computes the label keys, so materialize to avoid merging the feed twice.
        return build_labelled_panel(
            statements_df if profile.price_features else materialize(statements_df),
            self.market,
            profile,
        )

    def income_periods(self) -> DataFrame:
        """Return the income feed's distinct (ticker, period end) pairs with their publication dates."""
        return features.publication_lag(
            self.feed_versions(INCOME_STATEMENT).select(*PERIOD_KEY).distinct()
        )

    @cached_property
    def market(self) -> prices.Market:
        return self.open_market()

    def open_market(self) -> prices.Market:
        return prices.Market.of(self.table("price_downloads"))

    def scores(self) -> DataFrame:
        """Return the latest logged score per run and ticker."""
        return forecasts.get_latest_scores(self.table("past_scores"))

    def model_tables(self) -> tuple[DataFrame, DataFrame]:
        return self.table("model_bundles"), self.table("model_trees")

    def bundle(self, profile: Profile, snapshot: str | None = None) -> ModelBundle:
        """Load the profile's saved model for ``snapshot``, or its latest model if no snapshot is given."""
        return load_bundle(*self.model_tables(), profile.name, snapshot)
