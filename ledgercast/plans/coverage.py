"""Audit each company's coverage from the ticker list to the training set to find dropped, sparse or stale data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercast.domain import PERIOD_END, STATEMENTS
from ledgercast.functions.names import quote
from ledgercast.operators.prices import Market
from ledgercast.operators.relational import aggregate_by, union_panels
from ledgercast.plans.datasets import build_labelled_panel, load_snapshot_statements
from ledgercast.profiles import Profile
from ledgercast.runtime import materialize

# Maps each stage's count column, in pipeline order, to the status assigned to a company when that count is 0.
STAGE_DROP_REASONS = {
    "statement_files": "no_files",
    "periods": "no_reports",
    "priced_sessions": "no_prices",
    "training_rows": "no_labels",
}


def coverage_audit(
    universe: DataFrame,
    envelopes: DataFrame,
    market: Market,
    snapshot: str,
    profile: Profile,
    period: str = "quarterly",
) -> DataFrame:
    """Return one row per ticker ``requested`` in ``universe`` or found in ``envelopes`` (with metadata) for ``snapshot``.

    Each row counts the ticker's ``statement_files``, the ``valid_files`` among them, its ``periods``, ``priced_sessions``
    and ``training_rows``. ``asof_date`` and ``missing_features`` come from its latest period, and ``last_priced`` is the
    date of its latest price. ``status`` identifies the first stage with a zero count, or is ``ok``.

    Each source is pre-aggregated to one row per ticker before the union, so tickers with many quotes do not cause skew.
    """
    files = envelopes.where(F.col("snapshot_name") == snapshot)
    files = files.withColumn("is_statement", F.col("endpoint").isin(*STATEMENTS))
    panel = build_labelled_panel(
        materialize(load_snapshot_statements(envelopes, snapshot, period)),
        market,
        profile,
    )
    null_count_sql = " + ".join(
        f"int({quote(feature)} IS NULL)" for feature in profile.features
    )
    source_metrics = [
        universe.selectExpr("ticker", "true AS requested"),
        aggregate_by(
            files,
            ["ticker"],
            statement_files="int(count_if(is_statement))",
            valid_files="int(count_if(is_statement AND is_valid))",
        ),
        aggregate_by(
            panel,
            ["ticker"],
            periods="count(*)",
            asof_date="max(asof_date)",
            missing_features=f"max_by({null_count_sql}, {PERIOD_END})",
            training_rows=f"count({profile.label})",
        ),
        aggregate_by(
            market.quotes,
            ["ticker"],
            priced_sessions="count(DISTINCT trade_date)",
            last_priced="max(trade_date)",
        ),
    ]
    unioned = union_panels(source_metrics)
    companies = aggregate_by(
        unioned,
        ["ticker"],
        **{column: f"max({column})" for column in unioned.columns[1:]},
    )
    companies = companies.where("requested OR statement_files IS NOT NULL")
    companies = companies.fillna(
        {"requested": False} | dict.fromkeys([*STAGE_DROP_REASONS, "valid_files"], 0)
    )
    status_branches = " ".join(
        f"WHEN {count_column} = 0 THEN '{status}'"
        for count_column, status in STAGE_DROP_REASONS.items()
    )
    return companies.selectExpr(
        "* EXCEPT (training_rows)",
        "training_rows",
        f"CASE {status_branches} ELSE 'ok' END AS status",
    )
