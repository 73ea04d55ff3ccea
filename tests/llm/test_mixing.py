"""Tests that source targets follow the mixing weights and that rounding meets them without bias."""

import math
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import first

from stallkeeper.llm import queries
from stallkeeper.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.corpus import collect_by_id, make_df
from tests.shop import records, values

DOCS = "doc_id long, source string, text string"
WEIGHTS = "source string, weight double"


def make_corpus(spark, sizes_by_source):
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return make_df(
        spark,
        DOCS,
        [
            (doc_id, source, "word\x0b" * size)
            for doc_id, (source, size) in enumerate(doc_specs)
        ],
    )


def totals_by_source(plan_df):
    agg_exprs = (
        first("target").alias("target"),
        F.sum("taken").alias("taken"),
        F.max("size").alias("longest"),
    )
    return {
        row.pop("source"): row
        for row in records(plan_df.groupBy("source").agg(*agg_exprs))
    }


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = make_corpus(
        spark, dict.fromkeys([None, "😀", "\uffee", "a", "src10", "src2", "Z"], [1, 1])
    )
    expected = {"Z": 5, "a": 2, "src10": 1, "src2": 5, "\uffee": 2, "😀": 1, None: 5}
    assert dict(values(assign_round_robin_weights(docs, (5, 2, 1)))) == expected


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = make_corpus(
        spark,
        {
            "tiny": [4, 6, 0],
            "small": [100],
            None: [10] * 80,
            "unweighted": [90],
            "blank": [0],
        },
    )
    weights = make_df(
        spark,
        WEIGHTS,
        [
            ("tiny", 5),
            ("small", 1),
            ("small", 1),
            (None, 1),
            ("blank", 2),
            ("absent", 9),
        ],
    )
    plan_df = plan_mix(docs, weights)
    targets = {"tiny": 30, "small": 300, None: 670, "unweighted": 0, "blank": 0}
    assert {
        source: (row["target"], row["taken"])
        for source, row in totals_by_source(plan_df).items()
    } == {source: (pytest.approx(target), target) for source, target in targets.items()}
    assert values(
        mix_sources(docs, weights).filter("source = 'tiny'"), "doc_id", "copy_no"
    ) == [(doc_id, copy_no) for doc_id in (0, 1) for copy_no in (1, 2, 3)]


def test_multilevel_rounding_meets_target_and_is_unbiased_and_deterministic(
    spark, large_data_plans
):
    docs = make_corpus(spark, {"hot": [1, 7, 40] * 1500})
    weights = make_df(spark, WEIGHTS, [("hot", 1)])
    baseline, repartitioned, reseeded = (
        collect_by_id(
            plan_mix(df, weights, MixConfig(budget_share=1.3, fan_in=17, seed=seed)),
            "size",
            "copies",
        )
        for df, seed in ((docs, 0), (docs.repartition(3), 0), (docs, 1))
    )
    assert baseline == repartitioned != reseeded
    assert abs(sum(size * copies for size, copies in baseline) - 1.3 * 48 * 1500) <= 20
    assert {copies for _, copies in baseline} == {1, 2}
    for offset in range(3):
        assert sum(copies for _, copies in baseline[offset::3]) / 1500 == pytest.approx(
            1.3, abs=0.04
        )


def test_budget_above_all_caps_gives_every_document_max_repeats(spark):
    docs = make_corpus(spark, {"a": [3, 5]})
    weights = make_df(spark, WEIGHTS, [("a", 1)])
    plan_df = plan_mix(docs, weights, MixConfig(budget_share=9, max_repeats=2))
    assert collect_by_id(plan_df, "copies") == [2, 2]


def test_duplicate_rows_count_towards_source_size_and_are_rounded_together(spark):
    docs = make_df(spark, DOCS, [(1, "a", "two words")] * 3 + [(2, "a", None)])
    plan_df = plan_mix(
        docs, make_df(spark, WEIGHTS, [("a", 1)]), MixConfig(budget_share=0.6)
    )
    assert collect_by_id(plan_df, "source_size", "copies") == [(6, 1)] * 3 + [(6, 0)]


def test_sample_mix_is_within_half_a_document_of_each_target(spark, sample_corpus):
    plan_df = queries.source_mix(spark, sample_corpus)
    source_totals = totals_by_source(plan_df).values()
    assert all(
        abs(row["taken"] - row["target"]) <= row["longest"] / 2 for row in source_totals
    )
    assert sum(row["target"] for row in source_totals) == pytest.approx(
        sum(values(plan_df, "size"))
    )
    assert plan_df.filter("taken > 3 * size").isEmpty()


def test_sample_mix_matches_reference_sampling_rates_up_to_rounding(
    spark, sample_corpus
):
    docs = collect_by_id(
        queries.read_table(spark, sample_corpus, "documents"), "source", "text"
    )
    word_counts = [len(text.encode().split()) for _, text in docs]
    sizes = Counter()
    for (source, _), size in zip(docs, word_counts, strict=True):
        sizes[source] += size
    weights, targets = dict(zip(sorted(sizes), cycle((5, 2, 1)))), {}
    while len(targets) < len(sizes):
        per_weight = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * per_weight > 3 * sizes[source]
        ]
        targets |= {
            name: min(weights.pop(name) * per_weight, 3 * sizes[name])
            for name in capped or list(weights)
        }

    actual = collect_by_id(
        queries.source_mix(spark, sample_corpus),
        "size",
        "source_size",
        "target",
        "taken",
    )
    for (source, _), size, (*metrics, taken) in zip(
        docs, word_counts, actual, strict=True
    ):
        assert metrics == [size, sizes[source], pytest.approx(targets[source])]
        assert taken in [
            size * round_fn(targets[source] / sizes[source])
            for round_fn in (math.floor, math.ceil)
        ]
