"""Builders for small test inputs. All companies, figures, URLs and API keys here are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.domain import MEASURES
from ledgercast.model.bundle import TREE_SCHEMA, ModelBundle
from ledgercast.model.trees import trees_from_nodes
from ledgercast.sources.tables import SCHEMAS

FAKE_API_KEY = "not-a-real-key"
URL = f"https://provider.example/data?apikey={FAKE_API_KEY}&symbol=X"
REDACTED_URL = "https://provider.example/data?apikey=REDACTED&symbol=X"
SNAPSHOT = "20240601"
NOON = datetime(2024, 6, 1, 12, tzinfo=UTC)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a row are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Build a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str, order_by: str) -> list:
    return [value for _, value in collect_rows(df, order_by, column)]


def quarter_end(offset: int) -> date:
    """Return the last day of the quarter ``offset`` quarters after Q1 2015."""
    year, quarter = divmod(offset + 1, 4)
    return date(2015 + year, 3 * quarter + 1, 1) - timedelta(days=1)


def statements(spark, ticker: str = "AAA", **series) -> DataFrame:
    """Build one company's merged statements for consecutive quarters from a list of values per measure."""
    schema = "ticker STRING, fiscalDateEnding DATE, " + ", ".join(
        f"{measure} DOUBLE" for measure in MEASURES
    )
    periods = enumerate(zip(*series.values()))
    rows = [
        {"ticker": ticker, "fiscalDateEnding": quarter_end(n), **dict(zip(series, row))}
        for n, row in periods
    ]
    return make_df(spark, schema, rows)


def make_envelope(response, status=200) -> str:
    metadata = {
        "provider": "FMP",
        "request_url": URL,
        "status_code": status,
        "fetched_at": NOON.isoformat(),
    }
    return json.dumps({"_metadata": metadata, "response": response}, indent=2)


def make_file_rows(files: dict[str, str]) -> list[tuple]:
    return [(path, NOON, text) for path, text in files.items()]


def raw_files(spark, files: dict[str, str]) -> DataFrame:
    return make_df(spark, "raw_files", make_file_rows(files))


def make_attempt_row(
    attempt_id,
    ticker,
    provider,
    status,
    response,
    endpoint="income_statement",
    minute=0,
) -> tuple:
    """Build a provider attempt row. ``response`` is the response body as text."""
    return (
        attempt_id,
        SNAPSHOT,
        ticker,
        endpoint,
        provider,
        URL,
        status,
        NOON + timedelta(minutes=minute),
        response,
    )


def day(offset: int) -> date:
    return date(2020, 1, 1) + timedelta(days=offset)


def make_price_row(
    ticker: str, day_offset: int, price, download_id: int = 1, hour: int = 0
) -> tuple:
    """Build a price download row dated ``day_offset`` days after 2020-01-01."""
    return download_id, ticker, day(day_offset), price, NOON + timedelta(hours=hour)


def flatten_tree(tree) -> list[dict]:
    """Flatten ``(feature, threshold, left, right)`` splits and ``(value, cover)`` leaves into stored node records."""
    nodes = []

    def add_node(subtree) -> dict:
        node = {"node_no": 7 * len(nodes)}
        nodes.append(node)
        if len(subtree) == 2:
            node.update(leaf_value=subtree[0], cover=subtree[1])
        else:
            left = add_node(subtree[2])
            right = add_node(subtree[3])
            node.update(
                feature=subtree[0],
                threshold=subtree[1],
                gain=1.5,
                cover=left["cover"] + right["cover"],
            )
            node.update(left_node=left["node_no"], right_node=right["node_no"])
        return node

    add_node(tree)
    return nodes[::-1]


def bundle(
    fill_values: dict[str, float],
    trees: dict[int, list],
    levels=None,
    profile: str = "basic",
) -> ModelBundle:
    """Build a model bundle from trees keyed by quantile level in percent. Requires an active Spark session."""

    def build_ensemble(tree_specs: list):
        tree_table = make_arrow_table(
            TREE_SCHEMA, [{"nodes": flatten_tree(tree)} for tree in tree_specs]
        )
        return trees_from_nodes(tree_table["nodes"].combine_chunks(), list(fill_values))

    return ModelBundle(
        model_id=1,
        profile_name=profile,
        snapshot_name=SNAPSHOT,
        created_at=NOON,
        label_horizon_trading_days=252,
        publication_lag_days=45,
        quantiles=levels or [percent / 100 for percent in trees],
        n_rows=100,
        features=list(fill_values),
        fill_values=list(fill_values.values()),
        ensembles={
            percent: build_ensemble(tree_specs) for percent, tree_specs in trees.items()
        },
    )


def make_margin_bundle() -> ModelBundle:
    """Build a model that predicts p / 100 at percentile p, plus 1 if the net margin is positive."""
    stump = ("netMargin", 0.0, (0.0, 1), (1.0, 1))
    return bundle(
        {"netMargin": -1.0},
        {percent: [(percent / 100, 2), stump] for percent in (5, 25, 50, 75, 95)},
    )
