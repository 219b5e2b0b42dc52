import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows, write_corpus


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, tiny_dir):
    """Write the smallest sample tables plus edge-case texts and nulls under new ids, and return the directory."""
    edge_cases = list(enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:-1], 1000))
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "lang": "en" if doc_id % 2 else None}
            for doc_id, text in edge_cases
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": doc_id % 2 and None} for doc_id, _ in edge_cases
        ]
        + [{"toxic": 1}],
        "benchmark": [
            {"item_id": item_id, "text": text} for item_id, text in edge_cases[:9]
        ],
        "pages": [
            {"page_id": page_id, "url": (text or "")[:40] or text, "html": text}
            for page_id, text in edge_cases
        ],
    }
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        **{
            name: read_rows(tiny_dir, name) + extra_rows
            for name, extra_rows in tables.items()
        }
    )


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(corpus_dir, "documents")}
