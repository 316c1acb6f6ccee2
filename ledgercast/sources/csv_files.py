"""Spreadsheet-friendly CSV output: reports and per-company financial statement exports."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgercast.domain import (
    CASH_FLOW,
    PERIOD_END,
    STATEMENT_MEASURES,
    STATEMENTS,
    period_named,
)
from ledgercast.errors import MissingInputError
from ledgercast.functions.names import quote_all, text_literal
from ledgercast.operators.features import free_cash_flow
from ledgercast.operators.relational import (
    with_columns,
    aggregate_by,
    unpivot_numeric,
    union_panels,
)
from ledgercast.runtime import materialize, get_parallelism
from ledgercast.sources.filesystem import format_partition_folder
from ledgercast.sources.raw_folder import write_raw_folder
from ledgercast.sources.small_files import read_small_files
from ledgercast.sources.versions import Version, VersionedFolder

logger = logging.getLogger(__name__)

# Use RFC 4180 quoting and preserve whitespace in names.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

EXPORTED_MEASURES = STATEMENT_MEASURES | {
    CASH_FLOW: (*STATEMENT_MEASURES[CASH_FLOW], "freeCashFlow")
}

# Match Spark's partition path escaping: these characters are percent-encoded, but plus signs are not.
_ESCAPED_CHARS_PATTERN = text_literal(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_TICKER_TO_FOLDER_EXPR = f"""coalesce(nullif(array_join(transform(regexp_extract_all(ticker, '(?s).', 0),
    c -> IF(c RLIKE {_ESCAPED_CHARS_PATTERN}, '%' || hex(c), c)), ''), ''), '__HIVE_DEFAULT_PARTITION__')"""
_TICKER_FROM_PATH_EXPR = (
    "url_decode(replace(regexp_extract(file_path, '/ticker=([^/]*)/'), '+', '%2B'))"
)


class ReportFolder:
    """Named CSV reports with headers. Each write creates a version that supersedes the previous one."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def write(self, name: str, report: DataFrame) -> DataFrame:
        """Write the report and return it checkpointed to avoid recomputation."""
        checkpointed_df = materialize(report)
        with self._versions(name).new_version(
            schema=checkpointed_df.schema.jsonValue()
        ) as version:
            checkpointed_df.write.options(**CSV_OPTIONS).csv(version.path)
        logger.info("wrote %s", version.path)
        return checkpointed_df

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a report using its saved schema."""
        version = self._versions(name).latest()
        if version is None:
            raise MissingInputError(f"there is no report {name} in {self.root}")
        reader = self.spark.read.schema(StructType.fromJson(version.note["schema"]))
        return reader.options(**CSV_OPTIONS).csv(version.path)

    def _versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{name}")


class StatementExport:
    """One CSV per company and statement, partitioned by snapshot, period, statement and ticker."""

    def __init__(
        self, spark: SparkSession, root: str, snapshot: str, period: str = "quarterly"
    ) -> None:
        folder = f"{format_partition_folder('snapshot', snapshot)}/{format_partition_folder('period', period_named(period).name)}"
        self.spark = spark
        self.versions = VersionedFolder(spark, f"{root}/{folder}")

    def write(self, reports: DataFrame) -> None:
        """Write the reports in date order. Cash flow files also include free cash flow."""

        def build_case_expr(make_expr: Callable[[Sequence[str]], str]) -> str:
            cases = (
                f"WHEN '{name}' THEN {make_expr([PERIOD_END, *EXPORTED_MEASURES[name]])}"
                for name in STATEMENTS
            )
            return f"CASE endpoint {' '.join(cases)} END"

        header_expr = build_case_expr(lambda columns: text_literal(",".join(columns)))
        line_expr = build_case_expr(
            lambda columns: f"to_csv(struct({quote_all(columns)}))"
        )
        statements = free_cash_flow(
            reports.where(reports["endpoint"].isin(*STATEMENTS))
        )
        # Cost depends on file count, not bytes, so set the partition count to stop Spark coalescing small partitions.
        lines = with_columns(statements, line=line_expr).repartition(
            get_parallelism(self.spark), "ticker"
        )
        files = aggregate_by(
            lines,
            ["ticker", "endpoint"],
            lines=f"sort_array(collect_list(struct({PERIOD_END}, line)))",
        )
        csv_files = files.selectExpr(
            f"'statement=' || endpoint || '/ticker=' || {_TICKER_TO_FOLDER_EXPR} || '/reports.csv' AS file_path",
            rf"concat_ws('\n', {header_expr}, lines.line, '') AS file_text",
        )
        # A version is only visible once committed, so individual files do not need to be staged and renamed.
        with self.versions.new_version() as version:
            write_raw_folder(csv_files, version.path)

    def read(self) -> DataFrame:
        """Read the export in long format: one row per file, data line and measure, with ``amount`` and ``line_no``."""
        version = self.versions.latest()
        if version is None:
            raise MissingInputError(
                f"nothing has been exported to {self.versions.root.path}"
            )
        return union_panels(self._read_statement(version, name) for name in STATEMENTS)

    def _read_statement(self, version: Version, endpoint: str) -> DataFrame:
        folder = format_partition_folder("statement", endpoint)
        measures = EXPORTED_MEASURES[endpoint]
        files = read_small_files(
            version.location,
            [folder] if (version.location / folder).exists() else [],
            "csv",
        )
        line_schema = ", ".join(
            [f"{PERIOD_END} DATE", *(f"{measure} DOUBLE" for measure in measures)]
        )
        lines = (
            files.selectExpr(f"{_TICKER_FROM_PATH_EXPR} AS ticker", "file_text")
            .selectExpr(
                "ticker", r"posexplode(split(file_text, '\r?\n')) AS (line_no, line)"
            )
            .where("line_no > 0 AND line != ''")
            .selectExpr(
                "*",
                f"'{endpoint}' AS endpoint",
                f"inline(array(from_csv(line, '{line_schema}')))",
            )
        )
        long_df = unpivot_numeric(
            lines,
            ["ticker", "endpoint", PERIOD_END, "line_no"],
            measures,
            "measure",
            "amount",
        )
        return long_df.select(
            "ticker", "endpoint", PERIOD_END, "measure", "amount", "line_no"
        )
