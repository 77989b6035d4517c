import pytest

import corpus_pipeline
from tablesweep.sources.scratch import materialize
from tests.llm.support import make_documents, prose, with_conflicting_columns


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    # The insult and the password are fake test values.
    texts = {i: prose(i, 60) + " gumpfool" * 3 * (i % 5 == 0) for i in range(200)}
    original = prose(300, 300)
    shared = prose(301, 100)
    texts |= {300: original, 301: original, 302: original + " more", 303: None, 304: ""}
    texts |= {
        305: f"{prose(305, 60)}1 {shared} 1",
        306: f"{prose(306, 60)}2 {shared} 2",
    }
    texts |= {307: "password=made-up-one", 308: "na " * 50_000, None: "no id"}
    docs = make_documents(spark, [*texts.values(), texts[1]], [*texts, 1])
    docs = docs.selectExpr("*", "CAST(length(text) AS long) AS n_chars")
    docs = with_conflicting_columns(
        docs, "row", "spans", "tag", "score", "secrets", "kept_text"
    )

    dropped_by_stage = [range(0, 200, 5), [301, 302], [308], []]
    without_repeats = {305: f"{prose(305, 60)}11", 306: f"{prose(306, 60)}22"}
    edits_by_stage = [{}, {}, without_repeats, {307: "password=[SECRET]"}]
    for (_, stage), dropped_ids, edits in zip(
        corpus_pipeline.STAGES, dropped_by_stage, edits_by_stage
    ):
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir))
        texts = {i: text for i, text in texts.items() if i not in dropped_ids} | edits
        rows = docs.collect()
        assert docs.dtypes == input_docs.dtypes
        assert {row.doc_id: row.text for row in rows} == texts
        assert all(row.text is None or row.n_chars == len(row.text) for row in rows)
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
        .filter("piece = 0")
        .collect()
    )
    assert sorted((piece.doc_id for piece in pieces), key=str) == sorted(texts, key=str)


def test_secrets_adjacent_to_repeated_passages_do_not_reach_packing(
    spark, data_dir, monkeypatch
):
    # The passwords and keys are fake test values.
    shared, packed_texts = prose(1, 70), []
    texts = [
        f"{prose(i, 80)}{i} {shared} password={i}made-up-value {prose(-i, 9)}"
        for i in (2, 3)
    ]
    texts += [
        f"{prose(i, 80)} AKIA{i}MADEUP{i}000000000000 {prose(6, 70)}" for i in (4, 5)
    ]
    make_documents(spark, texts, range(1001, 1005)).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    def pack_spy(spark, docs, input_dir):
        packed_texts.extend(row.text for row in docs.orderBy("doc_id").collect())
        return corpus_pipeline.pack(spark, docs, input_dir)

    stages = [*corpus_pipeline.STAGES[:-1], ("packing", pack_spy)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert corpus_pipeline.run(spark, data_dir).count() == 4
    expected = [f"{prose(i, 80)}{i} {prose(-i, 9)}" for i in (2, 3)]
    assert packed_texts == expected + [f"{prose(i, 80)} " for i in (4, 5)]


def test_empty_input_returns_no_rows(spark, data_dir):
    make_documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
