import corpus_pipeline
from riskloom.plans.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    unpack_token_ids,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def corpus(spark, texts):
    rows = [
        (doc_id, text, "en" if doc_id % 5 else None, None, text and len(text) or None)
        for doc_id, text in texts
    ]
    return documents(spark, rows, SCHEMA)


def test_each_stage_transforms_previous_stage_output(spark, word_ids):
    clean_texts = {doc_id: generate_text(150, doc_id) for doc_id in range(60)} | {
        60: generate_text(9_000, "long")
    }
    # This is a fake credential for testing.
    text_with_secret = f'{generate_text(300, "leak")} password = "k3Jq9ZxW2mPv"'
    dirty_texts = {
        100: generate_text(150, "junk").replace(" ", " | "),
        101: clean_texts[1],
        102: f"{generate_text(150, 'own')}\n{clean_texts[2].splitlines()[0]} more",
        103: generate_text(150, 3, line_words=17),
        104: text_with_secret,
    }
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, start=200))
    stage_changes = [
        {100: None} | dict.fromkeys(edge_cases),
        {101: None, 102: generate_text(150, "own")},
        {103: None},
    ]
    stage_changes.append({104: text_with_secret.replace("k3Jq9ZxW2mPv", "<SECRET>")})

    expected = clean_texts | dirty_texts | edge_cases
    docs = corpus(spark, [*expected.items(), (7, clean_texts[7])])
    expected_dtypes = docs.dtypes
    for (_, stage), changes in zip(corpus_pipeline.STAGES, stage_changes):
        docs = materialize(stage(spark, docs, ""))
        expected = {
            doc_id: text
            for doc_id, text in (expected | changes).items()
            if text is not None
        }
        assert docs.dtypes == expected_dtypes
        assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
            doc_id: (text, len(text)) for doc_id, text in expected.items()
        }

    token_ids = {doc_id: [] for doc_id in expected}
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs, "").orderBy("piece").collect()
    ):
        token_ids[piece.doc_id] += unpack_token_ids(piece.ids)
    assert token_ids == {
        doc_id: [*word_ids(text), 0] for doc_id, text in expected.items()
    }


def test_downstream_stages_handle_null_and_blank_rows(spark):
    docs = documents(
        spark,
        [(None, None, None, None, None), (1, "", "en", "s", 0), (2, " ", None, "s", 1)],
        SCHEMA,
    )
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert set(stage(spark, docs, "").collect()) == set(docs.collect())
    assert [
        row.length for row in corpus_pipeline.pack_sequences(spark, docs, "").collect()
    ] == [1, 1, 1]


def test_pipeline_handles_empty_corpus(spark, output):
    corpus(spark, []).write.parquet(f"{output}/documents.parquet")
    assert corpus_pipeline.run(spark, output).collect() == []
