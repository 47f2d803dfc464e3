"""Test the sketch and sampling jobs against exact results from DuckDB."""

import math

import pytest

from feederlake import jobs
from feederlake.definitions import expand_includes
from feederlake.sources.feeds import BUILT_IN_FEEDS
from tests.support import assert_rows, run_sql, write_tables


def run_exact_query(data_dir, sql):
    return run_sql(data_dir, expand_includes(sql))[1]


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory):
    """Write more circuits and sections than the sketches have counters, a few at the thresholds."""
    feeders = (
        ["third"] * 20_000
        + ["in"] * 600
        + ["out"] * 299
        + [f"F{n}" for n in range(39_101)]
    )
    rows = [
        {
            "nyhcpv_csv_nfeeder": feeders[n * 7919 % len(feeders)],
            "nyhcpv_csv_nsection": f"S{n % 45_001}",
            "nyhcpv_csv_nvoltage": 13.2,
            "nyhcpv_csv_nmaxhc": float(n * 31 % 9973),
            "at": f"2026-0{n % 3 + 1}-01",
        }
        for n in range(len(feeders))
    ]
    return write_tables(tmp_path_factory.mktemp("long-tail"), utility1_circuits=rows)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir", "long_tail_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_section_coverage_is_within_five_percent(spark, data_dir):
    monthly_sections = run_exact_query(
        data_dir,
        """SELECT date_trunc('month', ingestion_date)::DATE, list(trim(nyhcpv_csv_nsection, ' '))
        FROM utility1_circuits WHERE trim(nyhcpv_csv_nsection, ' ') <> '' GROUP BY 1 ORDER BY 1""",
    )
    actual = sorted(jobs.approx_section_coverage(spark, data_dir).collect())
    seen_sections = set()
    for row, (month, sections) in zip(actual, monthly_sections, strict=True):
        seen_sections |= set(sections)
        assert (row.load_month, row.row_count) == (month, len(sections))
        assert row.sections_in_month == pytest.approx(
            len(set(sections)), rel=0.05, abs=2
        )
        assert row.sections_so_far == pytest.approx(len(seen_sections), rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = run_exact_query(
        data_dir,
        """SELECT date_trunc('month', ingestion_date)::DATE, nyhcpv_csv_nvoltage AS kv,
               list_sort(list(nyhcpv_csv_nmaxhc))
        FROM utility1_circuits WHERE isfinite(kv) AND kv > 0 AND isfinite(nyhcpv_csv_nmaxhc)
        GROUP BY ALL ORDER BY 1, 2""",
    )
    actual = sorted(jobs.approx_hosting_quantiles(spark, data_dir).collect())
    for row, (month, voltage, values) in zip(actual, groups, strict=True):
        size = len(values)
        assert row[:3] == (month, voltage, size)
        assert row.p10_mw <= row.p50_mw <= row.p90_mw
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:], strict=True):
            min_rank = values.index(estimate) + 1
            tolerance = 0.01 * size + 1
            assert (
                min_rank - tolerance
                <= quantile * size
                <= min_rank + values.count(estimate) - 1 + tolerance
            )


def test_heavy_hitters_include_all_frequent_circuits_and_no_rare_ones(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        """SELECT table_name, circuit_id, count(*), sum(count(*)) OVER (PARTITION BY table_name)
        FROM ({{feed_rows}}) WHERE circuit_id <> '' AND table_name <> 'utility2_circuits'
        GROUP BY 1, 2""",
    )
    estimates = {
        row[:2]: row[2] for row in jobs.approx_heavy_circuits(spark, data_dir).collect()
    }
    for table, circuit, count, total in exact_counts:
        estimate = estimates.pop((table, circuit), None)
        if estimate is None:
            assert count < 0.01 * total
        else:
            assert count >= 0.005 * total and abs(estimate - count) <= 0.005 * total
    assert not estimates


def test_sample_keeps_all_rows_for_ten_percent_of_circuits(spark, data_dir, tmp_path):
    circuits = run_exact_query(
        data_dir,
        """SELECT utility_id, circuit_id, count(*) FILTER (feed = 'circuits'),
               count(*) FILTER (feed = 'install_der'), count(*) FILTER (feed = 'planned_der')
        FROM ({{feed_rows}}) WHERE circuit_id <> '' GROUP BY ALL""",
    )
    sampled = jobs.qa_sample_by_circuit(spark, data_dir, str(tmp_path)).collect()
    assert set(map(tuple, sampled)) <= set(circuits)
    assert abs(len(sampled) - len(circuits) / 10) <= 1 + 1.5 * math.sqrt(len(circuits))
    for feed in BUILT_IN_FEEDS:
        file_name = f"{feed.table_name}.parquet"
        full_df, sample_df = (
            spark.read.parquet(f"{root}/{file_name}") for root in (data_dir, tmp_path)
        )
        assert sample_df.dtypes == full_df.dtypes
    # Selection depends only on the circuit key, so resampling the sample keeps every row.
    assert_rows(jobs.qa_sample_by_circuit(spark, str(tmp_path)), sampled)
