import re
from collections import Counter
from math import log
from random import Random

import pyarrow as pa
import pytest
from anaquel.llm.license_templates import NOTICES, PASSAGES, TEMPLATES
from anaquel.llm.licenses import LicenseIndex, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, write_corpus
from tests.support import collect_sorted_tuples

MIT_TEXT = NOTICES[0].text
MPL_TEXT = next(passage.text for passage in PASSAGES if passage.label == "mpl-2.0")


def detect_license_labels(*texts: str) -> list[list[str]]:
    matches = LicenseIndex().scan(pa.array(texts))["matches"].to_pylist()
    return [[match["label"] for match in text_matches] for text_matches in matches]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.label)
def test_detects_every_template_regardless_of_formatting(template):
    commented = "\n * ".join(template.text.upper().split())
    assert template.label in detect_license_labels(f"/* {commented} */")[0]


def test_notice_match_tolerates_small_edits_but_requires_key_phrases():
    reworded = MIT_TEXT.replace("any person", "any natural or legal person").replace(
        "hereby ", ""
    )
    restricted = MIT_TEXT.replace("without restriction", "with restriction")
    assert detect_license_labels(reworded, restricted, f"{MIT_TEXT} {MIT_TEXT}") == [
        ["mit"],
        [],
        ["mit", "mit"],
    ]


def test_detects_notice_with_any_one_optional_word_replaced():
    words = MIT_TEXT.split()
    optional_positions = [i for i in range(len(words) - 2) if i not in (4, 5, 6)]
    texts = [" ".join([*words[:i], "xx", *words[i + 1 :]]) for i in optional_positions]
    assert detect_license_labels(*texts) == [["mit"]] * len(texts)


def test_match_requires_words_in_order_within_one_text():
    shuffled = "free of charge without restriction " + " ".join(
        sorted(MIT_TEXT.split())
    )
    assert detect_license_labels(shuffled, "the MIT", "License", "MIT own License") == [
        [],
        [],
        [],
        [],
    ]


def test_cited_license_is_suppressed_only_within_citing_license():
    lgpl_name = "GNU Lesser General Public License"
    labels = detect_license_labels(
        MPL_TEXT, lgpl_name, f"{lgpl_name} {MPL_TEXT} {lgpl_name}"
    )
    assert labels == [["mpl-2.0", "gpl"], ["lgpl"], ["lgpl", "mpl-2.0", "gpl", "lgpl"]]


def test_rare_word_index_matches_brute_force():
    def tokenize(text: str) -> list[str]:
        return re.findall("[a-z0-9]+", text.lower())

    doc_frequencies = Counter(
        word for template in TEMPLATES for word in set(tokenize(template.text))
    )

    def matches_at(
        start: int, words: list[str], template_words: list[str], phrases: list[str]
    ) -> bool:
        def get_window(offset: int, length: int) -> list[str]:
            return words[max(offset - 4, 0) : max(offset + length + 4, 0)]

        weights = [
            log(1 + len(TEMPLATES) / doc_frequencies[word]) for word in template_words
        ]
        matched_weight = sum(
            weights[i]
            for i, word in enumerate(template_words)
            if word in get_window(start + i, 1)
        )
        passage = " ".join(["", *get_window(start, len(template_words)), ""])
        return matched_weight >= 0.8 * sum(weights) and all(
            f" {phrase} " in passage for phrase in phrases
        )

    rng = Random(8)
    index = LicenseIndex()
    expected = []
    for template in NOTICES + PASSAGES:
        template_words, template_id = tokenize(template.text), TEMPLATES.index(template)
        phrases = [" ".join(tokenize(phrase)) for phrase in template.key_phrases]
        for mask_rate in (0.05, 0.1, 0.15, 0.2, 0.3):
            words = ["xx"] * 6 + [
                "xx" if rng.random() < mask_rate else word for word in template_words
            ]
            (matches,) = index.scan(pa.array([" ".join(words)]))["matches"].to_pylist()
            expected.append(
                any(
                    matches_at(start, words, template_words, phrases)
                    for start in range(len(words))
                )
            )
            assert (
                any(match["template"] == template_id for match in matches)
                == expected[-1]
            )
    assert 20 < sum(expected) < len(expected) - 20


def test_matches_include_offsets_and_overwrite_existing_column(spark):
    docs_df = make_documents_df(
        spark, [(1, "Under CC BY-SA 4.0")] * 2
    ).withColumnRenamed("n", "matches")
    expected = [
        {"label": "cc-by", "template": 2, "start": 1, "end": 3, "score": 1.0},
        {"label": "cc-by-sa", "template": 18, "start": 1, "end": 4, "score": 1.0},
    ]
    assert (
        collect_sorted_tuples(scan_licenses(docs_df), "n_words", "matches", "score")
        == [(6, expected, "extra")] * 2
    )
