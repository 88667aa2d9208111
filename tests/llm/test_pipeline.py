"""Test that each stage's results propagate to the encoded mix. The toxic term is synthetic."""

import corpus_pipeline
from cabcarbon.sources.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_random_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = {n: generate_random_text(80, n) for n in range(200)}
    texts |= {n: f"{generate_random_text(80, n)} zorblat" for n in range(200, 240)}
    texts |= {
        300: generate_random_text(80, 300).replace(" ", "### "),
        301: texts[1],
        302: f"{texts[2]} more",
    }
    rows = [
        (n, text, "en", f"s{n % 3}") for n, text in texts.items()
    ] + make_edge_case_rows()
    labels_df = table(spark, [(n, int(n >= 200)) for n in range(240)], LABELS_SCHEMA)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    input_columns = []
    ids_by_stage = [[row[0] for row in rows]]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        input_columns.append(docs.columns)
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        ids_by_stage.append(
            [row.doc_id for row in docs.orderBy("doc_id").select("doc_id").collect()]
        )

    removed_ids = [
        set(before) - set(after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ]
    assert removed_ids == [
        {300, 1000, 1001, 1002, -(2**40)},
        set(range(200, 240)),
        {301, 302},
    ]
    assert input_columns == [input_columns[0]] * 5
    assert set(ids_by_stage[4]) <= set(ids_by_stage[3])
    assert max(map(ids_by_stage[4].count, ids_by_stage[4])) == 3
    assert ids_by_stage[5] == ids_by_stage[4]
    assert docs.filter("NOT round_trip").isEmpty()


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
