import corpus_pipeline
from tests.llm.corpus import collect_by_key, random_text, write_corpus
from tests.support import make_df, rows
from wardline.execution import stored
from wardline.llm.jobs import read_table


def test_each_stage_filters_expected_documents(spark, tmp_path):
    original = random_text("original", 3000)
    passage = random_text("passage", 60)
    benchmark_text = random_text("item", 30)
    texts = [
        original,
        "12 + 34",
        None,
        f"{original} postscript",
        f"{random_text(4, 80)} {passage}",
        f"{passage}\n{random_text(5, 80)}",
        passage,
        f"{random_text(7, 50)} {benchmark_text} {random_text(70, 50)}",
        random_text(8, 9),
    ]
    records = [
        {"doc_id": n, "text": text, "lang": "en", "n_chars": len(text or "")}
        for n, text in enumerate(texts)
    ]
    input_dir = write_corpus(
        tmp_path, documents=records, benchmark=[{"item_id": 0, "text": benchmark_text}]
    )
    docs = read_table(spark, input_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = stored(stage(spark, docs, input_dir))
        assert docs.dtypes == input_df.dtypes
        stage_outputs.append(collect_by_key(docs))
    assert list(map(sorted, stage_outputs)) == [
        [0, 3, 4, 5, 6, 7, 8],
        [0, 4, 5, 6, 7, 8],
        [0, 4, 5, 7, 8],
        [0, 4, 5, 8],
    ]
    assert (stage_outputs[-1][5]["text"], stage_outputs[-1][5]["n_chars"]) == (
        random_text(5, 80),
        len(random_text(5, 80)),
    )
    assert stage_outputs[-1][4] == records[4] | {"source": None}
    assert rows(
        corpus_pipeline.run(spark, input_dir).filter("start = 0"), "doc_id"
    ) == [(0,), (4,), (5,), (8,)]


def test_language_stage_drops_only_unknown_languages(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents").select("doc_id", "text", "lang")
    unlabelled_rows = [
        (-1, "кот сидел на ковре и смотрел в окно", None),
        (-2, "this is the one of that", None),
    ]
    combined_df = docs.union(
        make_df(spark, "doc_id long, text string, lang string", *unlabelled_rows)
    )
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, combined_df, tiny_dir
    )
    assert rows(filtered_df, "doc_id") == [(-2,), *rows(docs, "doc_id")]


def test_pipeline_handles_edge_case_and_very_long_texts(spark, corpus_dir, corpus):
    pieces = corpus_pipeline.run(spark, corpus_dir).drop("ids").toPandas()
    per_document = pieces.groupby("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert (
        per_document.length == per_document.doc_tokens
    ).all() and per_document.length.max() > 30_000
    assert 0.75 * len(corpus) < len(per_document) < len(corpus)
