from pathlib import Path

import numpy as np
from pyspark.sql.functions import length

import corpus_pipeline
from cytotally.llm.queries import END_ID, PACKING_TOKENIZER
from cytotally.runtime import checkpoint_with_stats, get_shared_dir
from tests.llm.corpus import make_df, make_edge_case_rows, sort_rows, generate_text
from tests.llm.test_classifiers import generate_toxic_text
from tests.llm.test_tokens import load_reference_encoder


def write_tables(
    spark,
    data_dir,
    rows: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> None:
    make_df(spark, rows).withColumn("n_chars", length("text")).write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rows = [
        (n, generate_toxic_text(n, "blockhead") if n % 4 == 0 else generate_text(n, 60))
        for n in range(120)
    ] + make_edge_case_rows(3000)
    rows += [
        (200, generate_text(1, 60)),
        (201, f"{generate_text(2, 60)}\n{generate_text(201, 30)}"),
        (
            202,
            " more ".join(
                [generate_text(3, 30), generate_text(3, 60).split(" ", 30)[30]]
            ),
        ),
        (
            203,
            f"{generate_text(203, 40)} {generate_text('exam', 12).replace(' ', ', ')}",
        ),
        (204, f"{generate_text(204, 30)} {generate_text(5, 55)}"),
    ]
    write_tables(
        spark,
        tmp_path,
        rows,
        [(n, int(n % 4 == 0)) for n in range(100)],
        [(1, generate_text("exam", 30))],
    )
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    removed_ids_by_stage = [set(range(0, 120, 4)), {200}, {202}, {203}]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        before, docs = docs, checkpoint_with_stats(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == before.dtypes
        assert {row.doc_id for row in before.collect()} - {
            row.doc_id for row in docs.collect()
        } == expected

    remaining_rows = docs.collect()
    assert len(remaining_rows) == len(set(rows)) - sum(map(len, removed_ids_by_stage))
    for doc_id in (201, 204):
        unique_text = generate_text(doc_id, 30)
        assert [
            (row.text, row.n_chars) for row in remaining_rows if row.doc_id == doc_id
        ] == [(unique_text, len(unique_text))]
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    encode = load_reference_encoder(PACKING_TOKENIZER)
    packed = [
        (chunk.doc_id, token)
        for chunk in chunks
        for token in np.frombuffer(chunk.ids, "<u4").tolist()
    ]
    assert sort_rows(packed) == sort_rows(
        (row.doc_id, token)
        for row in remaining_rows
        for token in [*encode(row.text or ""), END_ID]
    )


def test_run_packs_remaining_documents_and_leaves_only_stage_outputs(spark, tmp_path):
    rows = [
        (1, generate_text(1, 60)),
        (2, generate_text(1, 60)),
        (3, generate_text("exam", 30)),
        (4, None),
    ]
    write_tables(spark, tmp_path, rows, [], [(1, generate_text("exam", 30))])
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    before = set(shared_dir.glob("*/*/_SUCCESS"))
    chunks = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(shared_dir.glob("*/*/_SUCCESS")) - before) == len(
        corpus_pipeline.STAGES
    )
    n_tokens = len(load_reference_encoder(PACKING_TOKENIZER)(rows[0][1]))
    assert sort_rows(chunks.select("doc_id", "length").collect()) == [
        (1, n_tokens + 1),
        (4, 1),
    ]


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
