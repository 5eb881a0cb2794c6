from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from logwright.functions.text import ENGLISH_STOP_WORDS
from logwright.operators import sketches
from logwright.queries import estimates
from tests.support import plain


@pytest.fixture(autouse=True)
def several_task_groups(monkeypatch):
    monkeypatch.setattr("logwright.functions.rows.TASKS_PER_GROUP", 2)


def assert_top_words(result, exact: Counter, n: int = 100) -> None:
    estimated = dict(result.collect())
    max_error = exact.total() / 10_000
    assert len(estimated) == result.count() == min(n, len(exact))
    assert all(
        word in exact and abs(estimate - exact[word]) <= max_error
        for word, estimate in estimated.items()
    )
    min_top_count = min((exact[word] for word in estimated), default=0)
    assert all(
        count <= min_top_count + 2 * max_error
        for word, count in exact.items()
        if word not in estimated
    )


def test_top_words(spark, data_dir):
    texts = (row["value"] for row in plain.table(data_dir, "corpus_lines"))
    exact = Counter(
        word for text in texts for word in plain.words(text, ENGLISH_STOP_WORDS)
    )
    assert_top_words(estimates.approx_top_words(spark, data_dir), exact)


@pytest.mark.parametrize(
    "frequent_words", [150, 3], ids=["clear leaders", "hardly any leaders"]
)
def test_top_words_when_vocabulary_exceeds_sketch_capacity(spark, frequent_words):
    word_expr = f"if(id % 3 = 0, 'common' || (id div 3 % {frequent_words}), 'rare' || id) AS value"
    lines = spark.range(600_000, numPartitions=3).selectExpr(word_expr)
    exact = Counter(
        f"common{n // 3 % frequent_words}" if n % 3 == 0 else f"rare{n}"
        for n in range(600_000)
    )
    assert_top_words(sketches.approx_top_words(lines), exact)


def assert_heavy_hitters(result, exact: dict[str, Counter]) -> None:
    rows = result.collect()
    for kind, counts in exact.items():
        estimated = {row.item: row.estimate for row in rows if row.kind == kind}
        total = counts.total()
        assert all(
            item in estimated for item, count in counts.items() if count * 200 >= total
        )
        assert all(
            counts[item] * 250 >= total
            and abs(estimated[item] - counts[item]) * 1000 <= total
            for item in estimated
        )


def test_heavy_hitters(spark, data_dir):
    requests = plain.requests_by_id(data_dir, "access_log").values()
    exact = {
        kind: Counter(filter(None, (getattr(request, kind) for request in requests)))
        for kind in ("host", "endpoint")
    }
    assert_heavy_hitters(estimates.approx_heavy_hitters(spark, data_dir), exact)


def test_heavy_hitters_at_threshold_among_many_rare_items(spark):
    host_expr = "CASE WHEN id % 200 = 0 THEN 'on' WHEN id % 300 = 1 THEN 'under' ELSE string(id) END AS host"
    requests = spark.range(300_000, numPartitions=5).selectExpr(
        host_expr, "string(id % 200) AS endpoint"
    )
    columns = requests.toArrow().to_pydict()
    assert_heavy_hitters(
        sketches.heavy_hitters(requests),
        {kind: Counter(items) for kind, items in columns.items()},
    )


def test_unique_hosts(spark, data_dir):
    exact = defaultdict(set)
    for request in plain.requests_by_id(data_dir, "access_log").values():
        if request.host and request.time:
            date = request.time.date().isoformat()
            for period in [
                ("date", date),
                ("month", date[:7]),
                ("year", date[:4]),
                ("all", "all"),
            ]:
                exact[period].add(request.host)
    estimated = {
        (row.level, row.period): row.estimate
        for row in estimates.approx_unique_hosts(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[period] - len(hosts)) <= max(2, 0.05 * len(hosts))
        for period, hosts in exact.items()
    )


def test_daily_sketches_have_bounded_size_and_deduplicate_hosts_across_days(spark):
    requests = spark.range(1_000_000).selectExpr(
        "string(id div 2) AS host",
        "make_timestamp_ntz(2021, 3, int(id % 2) + 1, 0, 0, 0) AS time",
    )
    daily_sketches = sketches.daily_host_sketches(requests)
    assert daily_sketches.agg(F.max(length("sketch"))).first()[0] < 17_000
    assert all(
        abs(row.estimate - 500_000) < 25_000
        for row in sketches.unique_host_estimates(daily_sketches).collect()
    )


def assert_percentiles(result, sizes_by_endpoint: dict[str, list[int]]) -> None:
    rows = result.collect()
    assert {row.endpoint: row["count"] for row in rows} == {
        endpoint: len(sizes) for endpoint, sizes in sizes_by_endpoint.items()
    }
    for row in rows:
        sizes = sorted(sizes_by_endpoint[row.endpoint])
        rank_tolerance = 1 + len(sizes) / 200
        assert row.p50 <= row.p90 <= row.p99
        for percent in (50, 90, 99):
            min_rank = bisect_left(sizes, row[f"p{percent}"]) + 1
            max_rank = bisect_right(sizes, row[f"p{percent}"])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= percent * len(sizes) / 100
                <= max_rank + rank_tolerance
            )


def test_size_percentiles(spark, data_dir):
    sizes_by_endpoint = defaultdict(list)
    for request in plain.requests_by_id(data_dir, "access_log").values():
        if request.endpoint:
            sizes_by_endpoint[request.endpoint].append(request.content_size or 0)
    assert_percentiles(
        estimates.approx_size_percentiles(spark, data_dir), sizes_by_endpoint
    )


def test_size_percentiles_of_high_traffic_endpoint_are_observed_values(spark):
    sizes = range(2**60 + 1, 2**60 + 600_000, 2)
    requests = spark.range(sizes.start, sizes.stop, sizes.step).selectExpr(
        "'/' AS endpoint", "id AS content_size"
    )
    assert_percentiles(sketches.approx_size_percentiles(requests), {"/": list(sizes)})
