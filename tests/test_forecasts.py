from pytest import approx

from ledgercast.operators import forecasts
from tests.builders import collect_column, make_df, collect_rows


def make_scores_df(spark, **scores_by_ticker):
    schema = "ticker STRING, q5 DOUBLE, q25 DOUBLE, q50 DOUBLE, q75 DOUBLE, q95 DOUBLE, y_12m DOUBLE"
    return make_df(
        spark,
        schema,
        [(ticker, *values) for ticker, values in scores_by_ticker.items()],
    )


def test_crossed_quantiles_are_sorted_with_nulls_last(spark):
    df = make_scores_df(
        spark, A=(3.0, 1.0, 2.0, 5.0, 4.5), B=(None, 2.0, 1.0, 1.0, 0.0), C=(1.0,) * 5
    ).drop("y_12m")
    assert collect_rows(
        forecasts.with_forecast_bands(forecasts.sort_quantiles(df))
    ) == [
        ("A", 1.0, 2.0, 3.0, 4.5, 5.0, 2.5, 4.0, 3.0),
        ("B", 0.0, 1.0, 1.0, 2.0, None, 1.0, None, 1.0),
        ("C", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 1.0),
    ]
    assert collect_rows(forecasts.check_quantile_crossing(df)) == [
        (3, 1, 1, 2.0, False)
    ]


def test_uncertainty_flags_are_computed_per_run(spark):
    widths = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 3.0),
        ("a", None),
        ("b", 0.0),
        ("b", 0.0),
        ("c", None),
        ("d", 9.0),
    ]
    df = make_df(
        spark,
        "n INT, run STRING, width DOUBLE",
        [(n, *row) for n, row in enumerate(widths)],
    )
    flags = collect_column(
        forecasts.with_uncertainty_flags(df, {"flag": "width"}, ["run"]), "flag", "n"
    )
    assert flags == [
        "narrow",
        "normal",
        "wide",
        "unknown",
        "narrow",
        "narrow",
        "unknown",
        "normal",
    ]


def test_rankings_break_ties_and_filter_downside_risk(spark):
    df = forecasts.with_forecast_bands(
        make_scores_df(
            spark,
            wide=(-0.1, 0.0, 0.5, 1.5, 2.0),
            narrow=(0.0, 0.25, 0.5, 0.75, 2.0),
            Narrow=(0.0, 0.25, 0.5, 0.75, 2.0),
            risky=(-0.11, 0.0, 1.0, 2.0, 3.0),
            unknown=(0.0, 0.1, None, None, None),
        )
    )
    ranking = collect_column(
        forecasts.rank_forecasts(df, top=4), "ticker", "forecast_rank"
    )
    assert ranking == ["risky", "Narrow", "narrow", "wide"]
    assert collect_column(forecasts.downside_screen(df), "ticker", "screen_rank") == [
        "wide",
        "Narrow",
        "narrow",
    ]
