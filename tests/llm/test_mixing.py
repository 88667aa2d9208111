"""Test water-filling against hand-computed values, and sampled sizes against their targets."""

from collections import Counter

import pytest

from cabcarbon.llm import queries
from cabcarbon.llm.mixing import MixConfig, mix_sources, plan_mix, water_fill
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_random_text,
    table,
    with_conflicting_columns,
)

SOURCES_SCHEMA = "source string, source_size long, weight double"


@pytest.mark.parametrize(
    "mix, expected",
    [
        # Source b starts below its cap and exceeds it only after receiving source a's excess.
        (MixConfig(), {"a": 30, "b": 450, "c": 520, "empty": 0}),
        (MixConfig(budget=0.04), {"a": 25, "b": 10, "c": 5, "empty": 0}),
        (
            MixConfig(budget=9, max_epochs=2),
            {"a": 20, "b": 300, "c": 1_680, "empty": 0},
        ),
    ],
    ids=["cascade", "no-cap", "infeasible"],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, mix, expected):
    rows = [("a", 10, 5.0), ("b", 150, 2.0), ("c", 840, 1.0), ("empty", 0, 5.0)]
    targets_df = water_fill(table(spark, rows, SOURCES_SCHEMA), mix).select(
        "source", "target"
    )
    assert dict(targets_df.collect()) == pytest.approx(expected)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = table(
        spark, [(None,), ("é",), ("a",), ("Z",), ("a",), ("😀",)], "source string"
    )
    assert dict(queries.build_cyclic_weights(docs).collect()) == {
        "Z": 5,
        "a": 2,
        "é": 1,
        "😀": 5,
        None: 2,
    }


def test_sample_sources_are_within_half_a_document_of_target(spark, sample_folder):
    plan = queries.source_mix(spark, sample_folder).toPandas()
    assert (plan.taken <= 3 * plan["size"]).all()
    assert plan.groupby("source").target.first().sum() == pytest.approx(
        plan["size"].sum()
    )
    for _, group in plan.groupby("source"):
        assert (group.source_size == group["size"].sum()).all()
        assert abs(group.taken.sum() - group.target.max()) <= group["size"].max() / 2
        assert group.copies.max() - group.copies.min() <= 1


def test_edge_case_rows_are_resampled_as_planned_regardless_of_partitioning(spark):
    rows = make_edge_case_rows() + [
        (n, generate_random_text(900, n), "en", f"s{n % 3}") for n in range(60)
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    weight_rows = [("web", 9.0), (None, 1.0), ("s0", 1.0), ("s1", 0.1), ("s2", None)]
    weights_df = table(spark, weight_rows, "source string, weight double")
    planned_copies = Counter()
    for row in plan_mix(docs, weights_df).collect():
        planned_copies[row.doc_id] += row.copies
    mixed_df = mix_sources(docs.repartition(5), weights_df)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == +planned_copies
    assert (
        planned_copies[1004],
        planned_copies[None],
        planned_copies[2],
        planned_copies[-(2**40)],
    ) == (6, 3, 0, 0)
    assert mix_sources(docs.limit(0), weights_df).isEmpty()
