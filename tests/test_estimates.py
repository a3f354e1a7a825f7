"""Compare approximate aggregations with exact results."""

import math

import pytest

from orderloom.analytics.deliveries import QUANTILES
from orderloom.analytics.jobs import approx_delivery_quantiles
from orderloom.analytics.sql import SORTED_DURATIONS
from orderloom.quality.jobs import approx_hot_keys, approx_key_counts
from orderloom.quality.sql import EXACT_KEY_COUNTS, EXACT_VALUE_COUNTS
from tests.compare import run_sql


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    """Return the dataset directory. The sample must be large enough for the sketches to leave exact mode."""
    return f"{data_root}/sf0.1" if request.param == "sample" else odd_dir


def test_key_counts_are_within_five_percent(spark, data_dir):
    exact = {row[:2]: row[2:] for row in run_sql(EXACT_KEY_COUNTS, data_dir)[1]}
    estimated = {
        row[:2]: row[2:] for row in approx_key_counts(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, (file_rows, *counts) in exact.items():
        assert estimated[key][0] == file_rows
        assert list(estimated[key][1:]) == pytest.approx(counts, rel=0.05)


def test_hot_keys_match_exact_counts_at_one_percent_threshold(spark, data_dir):
    counts = run_sql(
        f"{EXACT_VALUE_COUNTS} HAVING 100 * feed_rows >= total_rows", data_dir
    )[1]
    assert counts and sorted(
        map(tuple, approx_hot_keys(spark, data_dir).collect())
    ) == sorted(counts)


def test_duration_quantiles_are_within_rank_error_bound(spark, data_dir):
    durations = dict(run_sql(SORTED_DURATIONS, data_dir)[1])
    stores = approx_delivery_quantiles(spark, data_dir).collect()
    assert {store.store_id: store.delivery_count for store in stores} == {
        id_: len(d) for id_, d in durations.items()
    }
    for store in stores:
        for name, quantile in QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * store.delivery_count))
            max_rank = math.ceil((quantile + 0.005) * store.delivery_count)
            assert store[name] in durations[store.store_id][min_rank - 1 : max_rank]
