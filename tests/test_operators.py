"""Tests that compare distributed operators with sequential reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from eventlens.functions.times import MINUTE, SECOND
from eventlens.operators import floods, joins
from eventlens.operators.bursts import bursts
from eventlens.operators.graphs import (
    connected_components,
    shortest_path_lengths,
    page_rank,
)
from eventlens.operators.joins import asof_join, interval_join, outer_interval_join
from eventlens.operators.matching import match_one_to_one
from eventlens.operators.ranking import earliest_n
from eventlens.operators.scans import (
    over_following,
    over_preceding,
    by_arrival,
    by_time,
    scan,
    through_current_row,
)
from eventlens.operators.sequences import funnel, find_streaks
from eventlens.operators.windows import (
    SlidingWindows,
    count_per_window,
    pane_spans,
    sliding_distinct_counts,
    sliding_sums,
    sliding_top_n,
)
from tests.builders import at, collect_sorted_rows


def generate_random_events(seed, count, times, keys=(1, 1, 2, 3), kinds=(0, 1)):
    """Return random ``(ts, seq, key, kind)`` tuples whose natural sort order is event order."""
    rng = random.Random(seed)
    seqs = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in rng.choices([23, 44, 63], k=count)
    }
    return [
        (rng.choice(times), seq, rng.choice(keys), rng.choice(kinds)) for seq in seqs
    ]


def create_events_df(spark, events):
    rows = [(at(ts), *rest) for ts, *rest in events]
    return spark.createDataFrame(rows, "ts timestamp, seq long, key long, kind int")


@pytest.fixture(params=["calm", "flooded"])
def with_and_without_floods(request, monkeypatch):
    """Run a test a second time with the hot-key threshold lowered to two simultaneous events."""
    if request.param == "flooded":
        monkeypatch.setattr(floods, "FLOOD_ROWS", 2)
        monkeypatch.setattr(floods, "PROBE_ONE_IN", 1)


with_and_without_hot_keys = pytest.mark.usefixtures("with_and_without_floods")


def group_by_key(events):
    groups = defaultdict(list)
    for event in events:
        groups[event[2]].append(event)
    return groups


@with_and_without_hot_keys
@pytest.mark.parametrize("order", ["time", "arrival"])
def test_scan_aggregates_across_chunks_in_both_directions(spark, order):
    events = generate_random_events(
        1, 400, range(-300, 300, 7), keys=(1, 1, 2, None), kinds=(None, 1, 5, 9)
    )
    expected = []
    for group in group_by_key(events).values():
        group.sort(key=lambda event: event[:2] if order == "time" else event[1])
        for index, (_, seq, _, _) in enumerate(group):
            frames = group[: index + 1], group[:index], group[index + 1 :]
            running, preceding, following = (
                [e[3] for e in frame if e[3]] for frame in frames
            )
            expected.append(
                (
                    seq,
                    sum(running) or None,
                    sum(preceding) or None,
                    sum(following) or None,
                )
            )
    kind = col("kind")
    result_df = scan(
        create_events_df(spark, events),
        ["key"],
        by_time("seq") if order == "time" else by_arrival(),
        so_far=through_current_row(F.sum, kind),
        earlier=over_preceding(F.sum, kind),
        later=over_following(F.sum, kind),
    )
    assert collect_sorted_rows(
        result_df, "seq", "so_far", "earlier", "later"
    ) == sorted(expected)


@pytest.mark.parametrize("n", [3, 1200])
def test_earliest_n_below_and_above_map_side_limit_threshold(spark, n):
    events = generate_random_events(2, 3000, range(200))
    groups = group_by_key(sorted(events)).values()
    expected = [
        (event[1], rank) for group in groups for rank, event in enumerate(group[:n], 1)
    ]
    result_df = earliest_n(create_events_df(spark, events), ["key"], n)
    assert collect_sorted_rows(result_df, "seq", "rank") == sorted(expected)


@pytest.mark.parametrize(
    ("size", "slide"), [(35, 5), (10, 10), (60, 2), (60, 7), (10, 4)]
)
def test_sliding_aggregates_match_naive_window_expansion(spark, size, slide):
    events = generate_random_events(
        3, 900, [*range(-99, 99), 500, 777], keys=(1, 1, 1, 2, 2, *range(40))
    )
    expected = defaultdict(Counter)
    for ts, _, key, _ in events:
        slide_offset = int(at(ts).timestamp()) % slide
        for end in range(ts - slide_offset + slide, ts + size + 1, slide):
            expected[end][key] += 1
    windows = SlidingWindows(size * SECOND, slide * SECOND)
    panes_df = count_per_window(create_events_df(spark, events), windows.pane, "key")

    counts = [
        (end, *entry)
        for end, key_counts in expected.items()
        for entry in key_counts.items()
    ]
    assert collect_sorted_rows(sliding_sums(panes_df, windows, ["key"])) == sorted(
        counts
    )
    distinct_counts = [(end, len(key_counts)) for end, key_counts in expected.items()]
    assert collect_sorted_rows(
        sliding_distinct_counts(panes_df, windows, "key")
    ) == sorted(distinct_counts)
    top_n = [
        (end, rank, *entry)
        for end, key_counts in expected.items()
        for rank, entry in enumerate(
            sorted(key_counts.items(), key=lambda e: (-e[1], e[0]))[:2], 1
        )
    ]
    assert collect_sorted_rows(
        sliding_top_n(pane_spans(panes_df, windows), windows, "key", 2)
    ) == sorted(top_n)


def test_slide_must_not_exceed_window_size():
    with pytest.raises(ValueError, match="at most"):
        SlidingWindows(7 * SECOND, MINUTE)


@pytest.fixture(params=["calm", "crowded"])
def with_and_without_crowds(request, monkeypatch):
    """Run a test a second time with a join bucket of three rows treated as skewed."""
    if request.param == "crowded":
        monkeypatch.setattr(joins, "ROWS_PER_PART", 2)


with_and_without_skew = pytest.mark.usefixtures("with_and_without_crowds")


@pytest.fixture
def two_sides(spark):
    events = generate_random_events(4, 300, [n / 2 for n in range(-400, 400)])
    left_rows, right_rows = (
        [event for event in events if event[3] == kind] for kind in (0, 1)
    )
    return (
        left_rows,
        right_rows,
        create_events_df(spark, left_rows),
        create_events_df(spark, right_rows),
    )


@with_and_without_skew
@pytest.mark.parametrize(("lower", "upper"), [(-5, 5), (0, 0), (2.5, 30), (-9, -1)])
def test_interval_join_includes_both_bounds(two_sides, lower, upper):
    left_rows, right_rows, left_df, right_df = two_sides
    same_key_pairs = [(a, b) for a in left_rows for b in right_rows if a[2] == b[2]]
    expected = [
        (a[1], b[1]) for a, b in same_key_pairs if lower <= b[0] - a[0] <= upper
    ]
    right_df = right_df.selectExpr("key", "ts AS other_ts", "seq AS other")
    joined_df = interval_join(
        left_df, right_df, "key", ("ts", "other_ts"), lower * SECOND, upper * SECOND
    )
    assert collect_sorted_rows(joined_df, "seq", "other") == sorted(expected)


@with_and_without_skew
def test_outer_interval_join_null_pads_only_unmatched_rows_once(two_sides):
    left_rows, right_rows, left_df, right_df = two_sides
    pairs = [
        (a[1], b[1])
        for a in left_rows
        for b in right_rows
        if a[2] == b[2] and abs(b[0] - a[0]) <= 2
    ]
    matched_seqs = {seq for pair in pairs for seq in pair}
    null_padded = [(a[1], None) for a in left_rows] + [(None, b[1]) for b in right_rows]
    expected = pairs + [row for row in null_padded if not matched_seqs & set(row)]
    right_df = right_df.selectExpr("key", "ts AS other_ts", "seq AS other")
    joined_df = outer_interval_join(
        left_df, right_df, "key", ("ts", "other_ts"), 2 * SECOND
    )
    assert Counter(collect_sorted_rows(joined_df, "seq", "other")) == Counter(expected)


@with_and_without_hot_keys
@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_selects_nearest_row_including_exact_matches(two_sides, forward):
    left_rows, right_rows, left_df, right_df = two_sides
    expected = []
    for ts, seq, key, _ in left_rows:
        candidates = [
            b
            for b in right_rows
            if b[2] == key and (b[0] >= ts if forward else b[0] <= ts)
        ]
        expected.append(
            (seq, (min if forward else max)(candidates)[1] if candidates else None)
        )
    joined_df = asof_join(left_df, right_df, ["key"], "found", forward=forward)
    assert collect_sorted_rows(
        joined_df.selectExpr("seq", "found.seq AS other")
    ) == sorted(expected)


@with_and_without_hot_keys
@pytest.mark.parametrize("length", [1, 3])
def test_streaks_match_sequential_reference(spark, length):
    events = generate_random_events(8, 900, range(-70, 70), kinds=(None, 0, 1, 1, 1, 1))
    expected = []
    for group in group_by_key(sorted(events)).values():
        for window in zip(*(group[start:] for start in range(length))):
            if all(event[3] for event in window) and window[-1][0] - window[0][0] < 2:
                expected.append((window[-1][1], window[0][0]))
    result_df = find_streaks(
        create_events_df(spark, events), ["key"], col("kind") == 1, length, 2 * SECOND
    )
    assert collect_sorted_rows(result_df, "seq", "first_ts") == sorted(expected)


@with_and_without_hot_keys
def test_funnel_follows_steps_within_and_across_chunks(spark):
    events = generate_random_events(
        5, 1500, range(0, 1500, 100), keys=range(150), kinds=range(5)
    )
    expected = []
    for key, group in group_by_key(sorted(events)).items():
        step_seqs = []
        for _, seq, _, kind in group:
            if kind == len(step_seqs) < 4:
                step_seqs.append(seq)
        expected += [(key, len(step_seqs), seq) for seq in step_seqs[:1]]
    df = create_events_df(spark, events).withColumn("first", col("seq"))
    steps = [col("kind") == step for step in range(4)]
    assert collect_sorted_rows(funnel(df, ["key"], steps, keep=["first"])) == sorted(
        expected
    )


@with_and_without_hot_keys
@pytest.mark.parametrize(
    ("times", "kinds", "within"),
    [
        pytest.param(
            range(-700, 700), [1], 2, id="one unbroken chain over several chunks"
        ),
        pytest.param(
            [n / 4 + 600 * (n % 3) for n in range(-40, 40)],
            [0, *[1] * 9],
            2,
            id="edges",
        ),
        pytest.param(
            range(0, 9000, 3), [0, *[1] * 500], 900, id="bursts longer than a chunk"
        ),
    ],
)
def test_bursts_match_sequential_reference(spark, times, kinds, within):
    events = generate_random_events(
        6, 6000, times, keys=[1] * 60 + list(range(20)), kinds=kinds
    )
    expected = []
    for key, group in group_by_key(sorted(events)).items():
        key_bursts = [[]]
        for ts, _, _, is_hit in group:
            if key_bursts[-1] and ts > key_bursts[-1][0] + within:
                key_bursts.append([])
            key_bursts[-1] = [*key_bursts[-1], ts] if is_hit else []
        expected += [
            (key, burst[0], burst[-1], len(burst)) for burst in key_bursts if burst
        ]
    result_df = bursts(
        create_events_df(spark, events), ["key"], col("kind") == 1, within * SECOND
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


@with_and_without_hot_keys
@pytest.mark.parametrize("kinds", [(0, 1), (0, 0, 1), (0, 1, 1)])
def test_one_to_one_matching_equals_greedy_reference(spark, kinds):
    keys = [1] * 1500 + list(range(700))
    events = generate_random_events(
        7, 3000, [*range(-700, 700), 0.5, 5.5], keys=keys, kinds=kinds
    )
    events += [(0, 1, -1, 0), (5, 2, -1, 1), (0, 3, -2, 0), (5.5, 4, -2, 1)]
    expected = []
    for key, group in group_by_key(sorted(events)).items():
        unmatched = {seq: ts for ts, seq, _, kind in group if kind == 1}
        for ts, seq in (event[:2] for event in group if event[3] == 0):
            matched_seq = next(
                (
                    right_seq
                    for right_seq, right_ts in unmatched.items()
                    if abs(right_ts - ts) <= 5
                ),
                None,
            )
            unmatched.pop(matched_seq, None)
            expected.append((key, seq, matched_seq))
        expected += [(key, None, seq) for seq in unmatched]
    df = create_events_df(spark, events)
    pairs_df = match_one_to_one(
        df.filter("kind = 0"), df.filter("kind = 1"), "key", timedelta(0, 5)
    )
    assert Counter(collect_sorted_rows(pairs_df)) == Counter(expected)


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain, star = range(1000, 1060), range(-30, 0)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 7) for leaf in star),
        (1, 2),
        (2, 1),
        (1, 2),
        (9, 9),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(components_df, "nodes") == [
        ([*star, 7],),
        ([1, 2],),
        (list(chain),),
    ]


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 5)]
    scores = [1 / 5] * 5
    for _ in range(6):
        contributions = [0.0] * 5
        for node, score in enumerate(scores):
            targets = [(dst, weight) for src, dst, weight in edges if src == node]
            targets = targets or [(other, 1) for other in range(5)]
            for target, weight in targets:
                contributions[target] += score * weight / sum(w for _, w in targets)
        scores = [0.15 / 5 + 0.85 * contribution for contribution in contributions]
    edges_df = spark.createDataFrame(edges, "src long, dst long, weight long")
    ranks_df = page_rank(
        spark.range(5).toDF("node"), edges_df, iterations=6, damping=0.85
    )
    assert [score for _, score in collect_sorted_rows(ranks_df)] == pytest.approx(
        scores, rel=1e-12
    )


def test_shortest_paths_respect_edge_direction_and_handle_cycles(spark):
    edges = [(0, 1), (1, 2), (2, 0), (2, 3), (0, 2), (3, 3), (4, 0)]
    distances_df = shortest_path_lengths(
        spark.range(1).toDF("node"), spark.createDataFrame(edges, ["src", "dst"])
    )
    assert collect_sorted_rows(distances_df) == [(0, 0), (1, 1), (2, 1), (3, 2)]


def test_shortest_paths_on_long_chain_with_shortcut_and_unreachable_cycle(spark):
    edges = [
        *((n, n + 1) for n in range(2000)),
        (10, 1500),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-3, 5),
    ]
    distances_df = shortest_path_lengths(
        spark.range(1).toDF("node"), spark.createDataFrame(edges, ["src", "dst"])
    )
    assert collect_sorted_rows(distances_df) == [
        (n, n if n < 1500 else n - 1489) for n in range(2001)
    ]
