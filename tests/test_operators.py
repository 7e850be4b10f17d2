"""Test each code path of the generic operators against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, spark_partition_id, when

from ordermill.operators import frequent, graphs, hot_keys, ranking
from ordermill.operators.cooccurrence import cooccurrence_counts
from ordermill.operators.effects import fit_crossed_effects
from ordermill.operators.joins import skew_join
from ordermill.operators.lookups import map_ids_to_values
from ordermill.operators.windows import add_window_columns
from ordermill.sources import folders
from tests import brute_force
from tests.comparison import assert_rows_equal


@pytest.fixture
def rng():
    return random.Random(1)


@pytest.fixture
def frame(spark):
    return lambda rows, schema: spark.createDataFrame(list(rows), schema).coalesce(3)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(frame, rng, how):
    keys = list(product([None, 1, 2, 3], [None, "a", "a "]))
    left = frame(((*rng.choice(keys), n) for n in range(40)), "k int, s string, x int")
    right = frame(((*rng.choice(keys), n) for n in range(8)), "k int, s string, y int")
    expected = left.join(right, ["k", "s"], how)
    assert_rows_equal(skew_join(left, right, ["k", "s"], how), expected.collect())


def test_skew_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_window_columns_are_independent_of_block_size(frame, rng, block_size):
    rows = [
        (rng.choice("aab"), t, rng.randint(-3, 3), rng.choice([None, "x"]))
        for t in range(80)
    ]
    expected = []
    for key in "ab":
        group = [row for row in rows if row[0] == key]
        notes = [None, *(row[3] for row in group), None]
        for i, row in enumerate(group):
            expected.append(
                (*row, sum(r[2] for r in group[: i + 1]), notes[i], notes[i + 2])
            )

    actual = add_window_columns(
        frame(rows, "key string, t int, amount int, note string"),
        ["key"],
        ["t"],
        floor(col("t") / block_size),
        totals={"total": col("amount")},
        previous={"before": col("note")},
        following={"after": col("note")},
    )
    assert_rows_equal(actual, expected)


def test_split_hot_keys_isolates_all_rows_of_hot_key(spark, configure):
    df = spark.range(30_000).select(when(col("id") % 3 > 0, col("id")).otherwise(-1))
    df = df.toDF("key")
    assert hot_keys.split_hot_keys([df], "key") == ([df], [])

    configure({hot_keys.HOT_KEY_ROWS_SETTING: 2_000})
    [normal_df], [hot_df] = hot_keys.split_hot_keys([df], "key")
    assert hot_df.groupBy("key").count().collect() == [(-1, 10_000)]
    assert normal_df.count() == 20_000


def test_replicate_rows_distributes_large_counts_across_partitions(frame):
    replicated = hot_keys.replicate_rows(
        frame([("a", 100_001), ("b", 1)], "row string, n bigint"), "n"
    )
    summary = replicated.groupBy("row").agg(
        F.count("*"), count_distinct("copy"), F.max("copy")
    )
    assert_rows_equal(summary, [("a", 100_001, 100_001, 100_001), ("b", 1, 1, 1)])
    assert (
        replicated.filter("row = 'a'").select(spark_partition_id()).distinct().count()
        > 1
    )


@pytest.mark.parametrize("hot_key_rows", [1, 50, 1000])
def test_row_numbers_are_independent_of_hot_key_threshold(
    frame, rng, configure, hot_key_rows
):
    configure({hot_keys.HOT_KEY_ROWS_SETTING: hot_key_rows})
    sizes, texts = [1, 2, None], ["", "10", "9", None]
    rows = [
        (rng.choice([0, n % 9]), rng.choice(sizes), rng.choice(texts))
        for n in range(200)
    ]
    rows.sort(key=lambda row: (sizes.index(row[1]), texts.index(row[2])))
    expected = [
        (*row, [r[0] for r in rows[: i + 1]].count(row[0]))
        for i, row in enumerate(rows)
    ]
    rng.shuffle(rows)
    df = frame(rows, "key int, size int, text string")
    assert_rows_equal(ranking.add_row_numbers(df, "key", ["size", "text"]), expected)


def test_lower_median(frame):
    values = {
        "even": [4, 1, 3, 2],
        "odd": [5, 1, 9, None],
        "tied": [2, 2, 2, 7],
        "none": [None],
    }
    df = frame(
        ((key, v) for key, group in values.items() for v in group), "key string, v int"
    )
    assert_rows_equal(
        ranking.lower_median(df, "key", "v"), [("even", 2), ("odd", 5), ("tied", 2)]
    )


def test_quantile_bounds(frame, rng):
    values = {
        "wide": [rng.randint(-(10**6), 10**6) for _ in range(101)],
        "tied": [0] * 9 + [-1, 5],
    }

    def compute_bound(group, quartile):
        candidates = [
            v
            for v in group
            if 4 * sum(other < v for other in group) >= quartile * len(group)
        ]
        return min(candidates, default=None)

    df = frame(
        ((key, v) for key, group in values.items() for v in group), "key string, v int"
    )
    actual = dict(ranking.quantile_bounds(df, "key", "v", 4).collect())
    assert actual == {
        key: [compute_bound(group, q) for q in (1, 2, 3)]
        for key, group in values.items()
    }


@pytest.mark.parametrize("max_inline_entries", [0, 10])
def test_ids_are_mapped_inline_or_by_join(frame, max_inline_entries):
    df = frame(
        enumerate([[2, 1, 2], [2, 1, 2], [3, 9, None], []]),
        "row int, ids array<bigint>",
    )
    lookup_df = frame([(1, "one"), (2, "two"), (3, None)], "key bigint, word string")
    actual = map_ids_to_values(df, {"words": col("ids")}, lookup_df, max_inline_entries)
    expected_words = ["two", "one", "two"]
    assert_rows_equal(
        actual.drop("ids"), [(0, expected_words), (1, expected_words), (2, []), (3, [])]
    )


@pytest.mark.parametrize("max_matrix_cells", [1, 200, 10**6])
def test_cooccurrence_counts(frame, rng, max_matrix_cells):
    ids = [-5, 0, 2**62, *range(1, 9)]
    rows = [[rng.sample(ids, rng.randrange(5)) for _ in "ab"] for _ in range(90)]
    expected = Counter(pair for left, right in rows for pair in product(left, right))
    expected[None, None] = len(rows)
    df = frame(rows, "x array<bigint>, y array<bigint>")
    counts = cooccurrence_counts(df, "x", "y", max_matrix_cells)
    assert_rows_equal(counts, [(*pair, count) for pair, count in expected.items()])


def test_heavy_hitters_excludes_rows_below_min_share(frame, rng):
    row_counts = {
        ("a", None): 300,
        (None, "a"): 150,
        (None, None): 100,
        ("just", "short"): 99,
    }
    rows = [*Counter(row_counts).elements(), *((str(n), "tail") for n in range(1351))]
    rng.shuffle(rows)
    actual = frequent.heavy_hitters(frame(rows, "x string, y string"), min_share=0.05)
    assert_rows_equal(
        actual, [(*row, count) for row, count in row_counts.items() if count >= 100]
    )


def test_frequent_itemsets(frame, rng):
    baskets = [
        (sorted(rng.sample(range(7), rng.randrange(6))), n % 3 + 1) for n in range(60)
    ]
    support = Counter()
    for items, weight in baskets:
        for size in range(1, len(items) + 1):
            support.update(dict.fromkeys(combinations(items, size), weight))
    actual = frequent.frequent_itemsets(
        frame(baskets, "items array<int>, weight bigint"), 9
    )
    assert_rows_equal(
        actual, [(list(items), count) for items, count in support.items() if count >= 9]
    )


def test_connected_components_with_chain_star_duplicate_edges_and_self_loop(frame, rng):
    chain = list(pairwise(rng.sample(range(300), 300)))
    star = [(leaf, 1500) for leaf in range(1000, 1100)]
    edges = [*chain, *star, (-1, -2), (-2, -1), (-1, -2), (5000, 5000)]
    actual = graphs.connected_components(frame(edges, "a bigint, b bigint"))
    assert_rows_equal(actual, brute_force.connected_components(edges).items())


@pytest.mark.parametrize(
    "links",
    [
        {(-1, 2): 3, (-1, 3): 1, (2, 2): 1, (2, 3): 1, (2, -1): 2, (3, 4): 1},
        {(-1, 2): 1, (2, 3): 1, (3, 2): 1},
    ],
    ids=["dead ends", "a cycle that mixes slowly"],
)
def test_page_rank(frame, links):
    nodes = [-1, 2, 3, 4, 2**62]
    weighted_edges = [(*link, weight) for link, weight in links.items()]
    actual = graphs.page_rank(
        frame(zip(nodes), "node bigint"),
        frame(weighted_edges, "source bigint, target bigint, weight int"),
        tolerance=1e-6,
    )
    expected = brute_force.page_rank(nodes, links, damping=0.85)
    assert dict(actual.collect()) == pytest.approx(expected, abs=1e-6)


def test_iterative_operators_delete_unreferenced_checkpoints(
    frame, monkeypatch, tmp_path
):
    monkeypatch.setattr(folders, "shared_folder", lambda spark: str(tmp_path))
    chain = frame(
        [(n, n + 1, 1, 0.5) for n in range(9)], "a int, b int, n int, total double"
    )
    results = [
        graphs.connected_components(chain.select("a", "b")),
        graphs.page_rank(
            frame(zip(range(10)), "node int"),
            chain.toDF("source", "target", "weight", "_"),
            0.2,
        ),
        fit_crossed_effects(chain.toDF("subject", "rater", "n", "total"), penalty=1),
    ]
    input_dirs = {
        Path(file).parent.name for result in results for file in result.inputFiles()
    }
    assert {folder.name for folder in tmp_path.iterdir()} == input_dirs and len(
        input_dirs
    ) == 3


def test_crossed_effects_are_exact_with_skewed_raters(frame, rng):
    ratings = [
        (rng.randrange(6), rng.choice([0, 0, n % 9]), rng.gauss(0, 2))
        for n in range(900)
    ]
    rating_totals = (
        frame(ratings, "subject int, rater int, value double")
        .groupBy("subject", "rater")
        .agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    )
    actual = dict(fit_crossed_effects(rating_totals, penalty=0.5).collect())
    assert actual == pytest.approx(brute_force.subject_effects(ratings, 0.5), abs=1e-7)
