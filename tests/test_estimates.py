"""Approximate aggregations stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from outreach.queries import reading
from outreach.queries import rules_sql as rules
from outreach.reports.estimates import estimate_list_digital_reach
from outreach.sources.tables import INBOX, POPULATION
from tests.support.compare import rows, run_sql
from tests.support.tables import PERIOD, SETTINGS

EXACT_REACH_SQL = f"""{rules.stages()}
SELECT region, source_file, count(DISTINCT id), count(DISTINCT member_id)
FROM {rules.ENTRIES} LEFT JOIN active ON member_id = id WHERE id IS NOT NULL GROUP BY ALL"""


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rolling_readership_is_within_five_percent(spark, data_dir):
    exact_sql = f"""
    SELECT org, window_end, count(DISTINCT id)
    FROM {rules.monthly_date_series("2023-06-01", 36, "window_end")} JOIN {rules.LOG}
      ON read_at >= window_end - INTERVAL 18 MONTH AND read_at < window_end
    WHERE org IS NOT NULL AND channel = 'inbox' AND is_read = 1 AND id IS NOT NULL GROUP BY ALL"""
    estimates = rows(reading.approx_active_reader_trend(spark, data_dir))
    for estimate, (*key, reader_count) in zip(
        estimates, rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert estimate == (*key, pytest.approx(reader_count, rel=0.05, abs=2))


def test_read_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_sql = f"""
    SELECT {rules.KIND}, list_sort(list((epoch_us(read_at) - epoch_us(received_at)) // 1000000))
    FROM {rules.DOCUMENTS} WHERE {rules.DIGITAL} AND {rules.TIMED_READ} GROUP BY 1"""
    estimates = rows(reading.approx_read_delay_quantiles(spark, data_dir))
    for estimate, (kind, delays) in zip(
        estimates, rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert estimate[:2] == (kind, len(delays))
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[2:], strict=True):
            assert value in delays
            assert bisect_right(delays, value) >= (quantile - 0.005) * len(delays) - 1
            assert bisect_left(delays, value) <= (quantile + 0.005) * len(delays) + 1


def test_approx_heavy_recipients_finds_all_heavy_hitters(spark, data_dir):
    exact_sql = f"""
    SELECT id, count(*) AS n, sum(n) OVER ()::BIGINT AS total
    FROM {rules.LOG} WHERE id IS NOT NULL GROUP BY id QUALIFY n * 1000 >= total"""
    assert rows(reading.approx_heavy_recipients(spark, data_dir)) == rows(
        run_sql(data_dir, exact_sql)
    )


def test_reach_is_exact_for_small_lists(spark, awkward_dir):
    estimates_df = reading.approx_list_digital_reach(spark, awkward_dir)
    assert rows(estimates_df) == rows(run_sql(awkward_dir, EXACT_REACH_SQL))


def test_reach_is_within_five_percent_for_lists_exceeding_sketch_size(spark, large_dir):
    tables = POPULATION.read(spark, large_dir), INBOX.read(spark, large_dir)
    estimates = rows(
        estimate_list_digital_reach(*tables, SETTINGS, PERIOD, sketch_size=4096)
    )
    for estimate, exact in zip(
        estimates, rows(run_sql(large_dir, EXACT_REACH_SQL)), strict=True
    ):
        assert estimate[:2] == exact[:2] and exact[2] > 4096
        assert estimate[2:] == pytest.approx(exact[2:], abs=0.05 * exact[2])
