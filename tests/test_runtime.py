from types import SimpleNamespace

import pytest

from ledgercast import runtime
from ledgercast.errors import ConfigurationError, SizeLimitError
from ledgercast.functions.names import double_literal, quote, snake_case, text_literal


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster_session)


def test_broadcast_respects_size_limit(spark):
    df = spark.range(1).selectExpr("string(id)", "array(1D)")
    assert runtime.broadcast_if_small(df, 100_000) is not df
    assert runtime.broadcast_if_small(df, 1_000_000) is df
    assert runtime.broadcast_if_small(df, 100_000, array_length=100) is df
    with pytest.raises(SizeLimitError), runtime.shared_value(
        spark, bytes(2000), max_bytes=1000
    ):
        pass


def test_concurrent_jobs_preserve_result_order_and_propagate_local_properties_and_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "quant")
    assert runtime.run_concurrently(
        spark, spark.range(3).count, lambda: sc.getLocalProperty("team")
    ) == [3, "quant"]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_identifiers_and_literals_round_trip_through_spark_sql(spark):
    text = "it's `a.b` \\ ${env:HOME} é\n"
    numbers = [0.1 + 0.2, -5e-324, 1.7e308]
    result_df = spark.range(1).selectExpr(
        f"{text_literal(text)} AS {quote('a.`b')}", *map(double_literal, numbers)
    )
    assert result_df.columns[0] == "a.`b" and list(result_df.first()) == [
        text,
        *numbers,
    ]


@pytest.mark.parametrize(
    ("name", "spelled"),
    [
        ("cashPctAssets", "cash_pct_assets"),
        ("netIncomeYoY", "net_income_yoy"),
        ("mom_12m", "mom_12m"),
        ("ROA", "roa"),
    ],
)
def test_snake_case(name, spelled):
    assert snake_case(name) == spelled
