"""Test the connection history jobs against hand-computed results and a held-out year."""

import pytest

from feederlake import jobs
from tests.support import NAN, assert_rows, day


def request_row(rating_mw, *iso_dates, **overrides):
    date_columns = ("requested_on", "promised_on", "connected_on", "withdrawn_on")
    dates = {
        name: text and day(text)
        for name, text in zip(date_columns, iso_dates, strict=False)
    }
    return {
        "utility_id": "1",
        "circuit_id": "F",
        "rating_mw": rating_mw,
        **dates,
        **overrides,
    }


REQUESTS = [
    *[request_row(1.0, "2025-01-31", "2025-03-10", "2025-03-10", record_id=0)] * 2,
    request_row(0.5, "2025-01-01", "2025-03-10", "2025-03-15", "2025-02-01"),
    request_row(2.0, "2025-03-01", None, None, "2024-12-01"),
    request_row(NAN, "2025-03-01"),
    request_row(9.0, None, "2025-01-01", "2025-02-01"),
]


def test_backlog_counts_requests_from_submission_until_closed(run):
    assert_rows(
        run(jobs.connection_backlog, connection_history=REQUESTS),
        [
            ("1", day("2025-01-01"), 2, 0, 0, 2, 1.5),
            ("1", day("2025-03-01"), 2, 2, 1, 1, 0.0),
        ],
    )


def test_connection_on_promised_date_is_on_time(run):
    actual = run(jobs.promise_reliability, connection_history=REQUESTS)
    assert_rows(actual, [("1", "medium", 2, 0.5, 2.5)])


def test_forecast_does_not_leak_future_outcomes(run):
    history = [
        request_row(1.0, "2024-05-01", None, "2024-08-01"),
        request_row(1.0, "2024-05-01", None, None, "2024-08-01"),
    ]
    for connected_on, connected_mw in (("2025-06-01", 1.0), ("2026-06-01", 0.0)):
        rows = [*history, request_row(1.0, "2025-05-01", "2025-07-01", connected_on)]
        actual = run(jobs.queue_delivery_forecast, connection_history=rows)
        assert_rows(actual, [("1", "F", 1, 1.0, 1.0, 0.5, connected_mw)])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_promised_capacity_baseline_on_held_out_year(
    spark, data_root, scale
):
    forecast_pdf = jobs.queue_delivery_forecast(
        spark, str(data_root / scale)
    ).toPandas()
    mse = (
        forecast_pdf[["expected_mw", "promised_mw"]]
        .sub(forecast_pdf.connected_mw, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.expected_mw < min(mse.promised_mw, forecast_pdf.connected_mw.var())
    assert forecast_pdf.expected_mw.sum() == pytest.approx(
        forecast_pdf.connected_mw.sum(), rel=0.25
    )
