"""Test sketch-based estimates against exact counts, on the sample tables and on inputs that exceed sketch capacity."""

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cohortflow.operators import estimates
from cohortflow.plans import advertising, app_events, attribution
from cohortflow.schemas import ATTRIBUTION_LOG
from tests.support import collect_rows, make_df, values


def assert_estimates_close(estimated, exact, num_key_cols):
    estimated, exact = (
        {row[:num_key_cols]: row[num_key_cols:] for row in rows}
        for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.04, abs=2), key


def test_cube_counts_distinct_users_per_subtotal(spark, duck, sample_dir):
    exact = duck.sql(
        """SELECT grouping(app, platform, country, channel), app, platform, country, channel, count(DISTINCT user_id)
           FROM (SELECT * REPLACE (lower(country) AS country) FROM app_events)
           WHERE new_device = 't' AND user_id IS NOT NULL GROUP BY CUBE (app, platform, country, channel)"""
    )
    assert_estimates_close(
        collect_rows(app_events.approx_new_users_cube(spark, sample_dir)),
        exact.fetchall(),
        5,
    )


def test_rolling_active_users_use_calendar_day_windows(spark, duck, sample_dir):
    exact = duck.sql(
        """SELECT app, platform, d.day, count(DISTINCT user_id) FILTER (d.day = e.day),
                  count(DISTINCT user_id) FILTER (d.day - e.day < 7), count(DISTINCT user_id)
           FROM (SELECT DISTINCT app, platform, day FROM app_events WHERE user_id IS NOT NULL) d
           JOIN app_events e USING (app, platform) WHERE d.day - e.day BETWEEN 0 AND 29 GROUP BY ALL"""
    )
    assert_estimates_close(
        collect_rows(app_events.approx_rolling_active_users(spark, sample_dir)),
        exact.fetchall(),
        3,
    )


def test_quantile_rank_error_is_within_one_percent(spark, duck, sample_dir):
    exact = duck.sql(
        """SELECT acquire_source, platform, date_trunc('month', date)::DATE, list_sort(list(spend / installs))
           FROM stored_spending WHERE spend > 0 AND installs > 0 GROUP BY ALL"""
    ).fetchall()
    estimated = {
        row[:3]: row[3:]
        for row in collect_rows(advertising.approx_cpi_quantiles(spark, sample_dir))
    }
    assert len(estimated) == len(exact)
    for *key, costs in exact:
        count, *quantiles = estimated[tuple(key)]
        assert count == len(costs)
        for probability, estimate in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count), count)
            assert costs[min_rank - 1] - 1e-9 <= estimate <= costs[max_rank - 1] + 1e-9


def test_top_sites_approximate_exact_counts_on_sample_data(spark, duck, sample_dir):
    site_counts = duck.sql(
        """SELECT (publisher_name, publisher_sub_site_id), count(*) FROM attribution_log
           WHERE record_type = 'install' AND publisher_name || publisher_sub_site_id IS NOT NULL GROUP BY ALL"""
    )
    exact = dict(site_counts.fetchall())
    total_rows = sum(exact.values())
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(attribution.approx_top_sub_sites(spark, sample_dir))
    }
    assert {
        site for site, count in exact.items() if count >= 0.01 * total_rows
    } <= estimated.keys()
    for site, counts in estimated.items():
        assert exact[site] >= 0.005 * total_rows
        assert counts == (
            pytest.approx(exact[site], abs=0.005 * total_rows),
            total_rows,
        )


def test_top_sites_finds_heavy_hitters_in_long_tail_data(spark):
    site_expr = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 300 IN (1, 2, 4) THEN 'one percent'
                   WHEN id % 300 = 5 THEN 'small' ELSE string(id) END AS publisher_sub_site_id"""
    log_df = spark.range(300_000).selectExpr(
        "'install' AS record_type", "'Adlark' AS publisher_name", site_expr
    )
    assert values(
        estimates.find_top_sub_sites(log_df),
        "sub_site_id",
        "install_rows",
        "total_rows",
    ) == [
        ("one percent", pytest.approx(3000, abs=750), 300_000),
        ("third", pytest.approx(100_000, abs=750), 300_000),
    ]


def test_network_overlap_approximates_exact_counts_on_sample_data(
    spark, duck, sample_dir, studio
):
    installs = duck.sql(
        """SELECT publisher_name, lower(list_filter([ios_ifa, google_aid], lambda id: regexp_matches(id, '[^0-]'))[1])
           FROM attribution_log WHERE record_type = 'install'"""
    ).fetchall()
    devices = {
        name: {device for network, device in installs if device and network == name}
        for name in studio.attribution.networks
    }
    exact = [
        (a, b, len(devices[a] | devices[b]), len(devices[a] & devices[b]))
        for a, b in combinations(sorted(devices), 2)
    ]
    assert_estimates_close(
        collect_rows(attribution.approx_network_overlap(spark, sample_dir)), exact, 2
    )


def test_network_overlap_is_within_tolerance_beyond_sketch_capacity(spark):
    def make_installs_df(network, start, end):
        return spark.range(start, end).select(
            lit(network).alias("publisher_name"), F.hex("id").alias("ios_ifa")
        )

    log_df = make_installs_df("A", 1, 200_001).union(
        make_installs_df("B", 150_001, 300_001)
    )
    log_df = log_df.withColumns(
        {"record_type": lit("install"), "google_aid": lit("0-0")}
    )
    assert values(estimates.estimate_network_overlap(log_df, ["C", "B", "A"])) == [
        ("A", "B", pytest.approx(300_000, rel=0.03), pytest.approx(50_000, abs=9000)),
        ("A", "C", pytest.approx(200_000, rel=0.03), 0),
        ("B", "C", pytest.approx(150_000, rel=0.03), 0),
    ]


def test_empty_log_has_no_top_sites_or_overlap(spark):
    log_df = make_df(spark, ATTRIBUTION_LOG, [])
    assert estimates.find_top_sub_sites(log_df).isEmpty()
    assert values(estimates.estimate_network_overlap(log_df, ["A", "B"])) == [
        ("A", "B", 0, 0)
    ]
