import string
import sys
import unicodedata
from collections import Counter, defaultdict

import pytest

from anaquel.functions.codes import strip_code
from anaquel.functions.text import normalize_text, spaced_tokens
from anaquel.plans import names
from tests.support import to_multiset, make_df, read_table, collect_sorted_tuples


def reference_clean_text(text: str | None) -> str:
    allowed_chars = string.ascii_letters + string.digits + "_"
    decomposed = unicodedata.normalize("NFKD", text or "")
    ascii_text = "".join(
        c for c in decomposed if c in allowed_chars or (c.isascii() and c.isspace())
    )
    return " ".join(ascii_text.split())


def applied(spark, column_fn, texts) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts]).repartition(4)
    return dict(collect_sorted_tuples(df.select("text", column_fn("text"))))


def test_normalize_text_examples(spark):
    expected = {
        " Año  :  CAÑÓN, eq.nuevo_2 ": "Ano CANON eqnuevo_2",
        "Nº ½ m² ß": "No 12 m2",
        "a\x1cb\xa0c\u200bd\x85e\n": "a b cde",
        None: "",
    }
    assert applied(spark, normalize_text, expected) == expected


def test_normalize_text_matches_nfkd_reference_for_all_characters(spark):
    characters = [chr(n) for n in range(sys.maxunicode + 1)]
    characters = [
        c for c in characters if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    ]
    texts = ["x".join(characters[i : i + 64]) for i in range(0, len(characters), 64)]
    texts += characters[:1024]
    assert applied(spark, normalize_text, texts) == {
        text: reference_clean_text(text) for text in texts
    }


def test_strip_code_removes_only_leading_and_trailing_whitespace(spark):
    texts = [f"{c}{c}0{c}1{c}" for c in map(chr, [*range(0x3100), 0xFEFF])] + [
        "",
        " \t",
    ]
    assert applied(spark, strip_code, texts) == {text: text.strip() for text in texts}


def test_tokens_are_runs_of_letters_and_decimal_digits(spark):
    expected = {
        "Y/O D'ARTE_2 m² ½ Nº5 µM": "y o d arte 2 m nº5 µm",
        "İZ ΟΔΟΣ.Α can\u0303on ٣表": "i\u0307z οδος α can on ٣表",
        " - ": "",
    }
    assert applied(spark, spaced_tokens, expected) == expected


@pytest.mark.parametrize("tables", ["data_dir", "messy_dir"])
def test_normalized_names_and_duplicates_match_reference(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    items = read_table(input_dir, "item_master")
    expected = [
        (item["item_id"], reference_clean_text(item["item_name"])) for item in items
    ]
    assert to_multiset(names.normalize_text(spark, input_dir)) == to_multiset(expected)

    asset_counts = Counter(a["item_id"] for a in read_table(input_dir, "assets"))
    ids_by_key = defaultdict(list)
    for item in items:
        ids_by_key[
            item["family_id"], reference_clean_text(item["item_name"]).upper()
        ].append(item["item_id"])
    expected_duplicates = [
        (
            item_id,
            family_id,
            name_key,
            len(ids),
            asset_counts[item_id],
            min(ids, key=lambda i: (-asset_counts[i], i)),
        )
        for (family_id, name_key), ids in ids_by_key.items()
        if family_id is not None and name_key and len(ids) > 1
        for item_id in ids
    ]
    assert expected_duplicates and to_multiset(
        names.duplicate_item_names(spark, input_dir)
    ) == to_multiset(expected_duplicates)
