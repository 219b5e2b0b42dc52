import random
import re

import pytest

from tests.llm.corpus import (
    collect_by_key,
    documents,
    lower_ascii,
    random_text,
    write_corpus,
)
from tests.support import physical_plan
from wardline.llm import jobs
from wardline.llm.license_templates import NOTICES, Template
from wardline.llm.licenses import scan_licenses, compute_idf_weights

LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def test_finds_every_occurrence_of_license_family_names(spark, corpus, tmp_path):
    edge_cases = [
        "CC cc BY by cc-by",
        "MIT\nLicense mit_license MİT license émit license",
        "license mit",
        "GNU general",
    ]
    texts = [*corpus.values(), *edge_cases, "cc by " * 3000]
    input_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)
        ],
    )
    result = jobs.license_scan(spark, input_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(result))
    for doc_id, row in collect_by_key(result).items():
        tokens = license_words(texts[doc_id])
        matches = [
            (start, label)
            for name, label in LICENSE_LABELS.items()
            for start in range(len(tokens))
            if tokens[start : start + len(name.split())] == name.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            len(tokens),
            len(matches),
            ",".join(labels),
        )
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert set(labels) <= set(row["labels"].split(",")) and (
            0 < row["score"] <= 1
        ) == bool(row["labels"])


def test_notice_matching_tolerates_substitutions_but_requires_key_phrases(spark):
    mit_notice = next(template.text for template in NOTICES if template.label == "mit")
    # Deliberately altered notices, made up for this test.
    altered_notices = [
        mit_notice.replace("person", "party").replace("Permission", "Leave"),
        mit_notice.replace("free of", "at a"),
    ]
    texts = [
        f"{random_text(1, 5)} {text} {random_text(2, 5)}"
        for text in (*altered_notices, *(template.text for template in NOTICES))
    ]
    doc_matches = [
        row["licenses"]
        for _, row in sorted(
            collect_by_key(scan_licenses(documents(spark, texts))).items()
        )
    ]
    assert [(match["label"], match["start"]) for match in doc_matches[0]] == [
        ("mit", 5)
    ] and 0.7 < doc_matches[0][0]["score"] < 1
    assert doc_matches[1] == []
    for template, matches in zip(NOTICES, doc_matches[2:]):
        assert (template.label, 5, template.confidence) in [
            (m["label"], m["start"], m["score"]) for m in matches
        ]


@pytest.mark.parametrize("min_coverage", [0.2, 0.6])
def test_indexed_search_matches_brute_force(spark, min_coverage):
    rng = random.Random(3)
    template = Template("x", "a b c d a e", ("c",))
    texts = [
        " ".join(rng.choices("abcde", [9, 5, 5, 2, 1], k=rng.randrange(30)))
        for _ in range(300)
    ]
    docs = documents(spark, texts)
    idf = compute_idf_weights(docs, [template])
    template_words = template.text.split()
    for doc_id, row in collect_by_key(
        scan_licenses(docs, [template], min_coverage)
    ).items():
        padded = [""] * 5 + texts[doc_id].split() + [""] * 5
        expected = []
        for start in range(len(padded) - 5):
            window = padded[start : start + 6]
            coverage = sum(
                idf[a] for a, b in zip(template_words, window) if a == b
            ) / sum(map(idf.get, template_words))
            if coverage >= min_coverage and "c" in window:
                expected.append(coverage)
        assert [match["score"] for match in row["licenses"]] == pytest.approx(expected)
