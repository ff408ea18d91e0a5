"""Check that the sketch-based jobs stay within their stated error bounds of the exact results."""

from collections import defaultdict

import pytest

from moorline.plans.equipment import approx_distinct_loggers
from moorline.plans.equipment_sql import DISTINCT_LOGGERS
from moorline.plans.history import approx_interval_quantiles
from moorline.plans.history_sql import SERVICE_INTERVALS
from moorline.plans.profiling import frequent_values, find_heavy_hitters
from moorline.plans.profiling_sql import VALUE_COUNTS
from tests.helpers import LARGE_DATA_CONF, rows_of, run_sql, settings


@pytest.fixture(params=["large", "awkward", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_distinct_loggers(spark, source):
    exact = {row[:3]: row[3:] for row in rows_of(run_sql(source, DISTINCT_LOGGERS))}
    estimates = rows_of(approx_distinct_loggers(spark, source))
    assert [row[:3] for row in estimates] == list(exact)
    for *group_key, uses, loggers in estimates:
        exact_uses, exact_loggers = exact[tuple(group_key)]
        assert uses == exact_uses
        assert abs(loggers - exact_loggers) <= max(2, 0.05 * exact_loggers)


def test_interval_quantiles(spark, source):
    exact = defaultdict(list)
    sql = f"SELECT family, year(service_day), interval_days FROM ({SERVICE_INTERVALS}) WHERE next_day IS NOT NULL"
    for family, year, days in rows_of(run_sql(source, sql)):
        exact[family, year].append(days)
    estimates = rows_of(approx_interval_quantiles(spark, source))
    assert [row[:2] for row in estimates] == list(exact)
    for family, year, count, late_count, *quantiles in estimates:
        days = sorted(exact[family, year])
        assert (count, late_count) == (len(days), sum(value > 180 for value in days))
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = (
                rank for rank, value in enumerate(days, start=1) if value == estimate
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def assert_frequency_estimates(actual: list[tuple], exact: dict, total: int) -> None:
    estimates = {(column, value): count for column, value, count in actual}
    assert len(estimates) == len(actual)
    assert {
        key for key, count in exact.items() if count >= 0.002 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact[key] >= 0.001 * total
        assert abs(estimate - exact[key]) <= 0.001 * total


def test_frequent_values(spark, source):
    exact = {row[:2]: row[2] for row in rows_of(run_sql(source, VALUE_COUNTS))}
    ((total,),) = rows_of(run_sql(source, "SELECT count(*) FROM utr_records"))
    assert_frequency_estimates(rows_of(frequent_values(spark, source)), exact, total)


@pytest.mark.parametrize("partitions", [3, 40])
def test_finds_heavy_hitters_at_threshold_in_high_cardinality_column(spark, partitions):
    total = 400_000
    df = spark.range(0, total, 1, partitions).selectExpr(
        """CASE WHEN id % 500 < 100 THEN 'common ' || id % 500
                WHEN id % 1500 BETWEEN 100 AND 199 THEN 'scarce ' || id % 1500
                WHEN id % 500 > 450 THEN NULL ELSE string(id) END AS value"""
    )
    exact = {("value", f"common {i}"): total // 500 for i in range(100)}
    with settings(spark, LARGE_DATA_CONF):
        assert_frequency_estimates(
            rows_of(find_heavy_hitters(df, ("value",), 0.002)), exact, total
        )
