from hypothesis import given, settings
from hypothesis import strategies as st

from cardmart.functions import text
from tests.builders import apply_rule

TEXTS = st.lists(
    st.text("abZYéÉñ5'-( \t\n\u00a0\u2003", max_size=12), min_size=40, max_size=60
)
FAST_SETTINGS = settings(max_examples=4, deadline=None, database=None, derandomize=True)


@FAST_SETTINGS
@given(TEXTS)
def test_whitespace_functions_match_python(spark, texts):
    assert apply_rule(spark, text.strip, texts) == {t: t.strip() for t in texts}
    assert apply_rule(spark, text.collapse_spaces, texts) == {
        t: " ".join(t.split()) for t in texts
    }
    assert apply_rule(spark, text.remove_spaces, texts) == {
        t: "".join(t.split()) for t in texts
    }


@FAST_SETTINGS
@given(TEXTS)
def test_title_case_matches_python(spark, texts):
    assert apply_rule(spark, text.title_case, texts) == {t: t.title() for t in texts}


def test_only_uppercase_words_are_title_cased(spark):
    expected = {
        "12  OAK lane": "12 Oak lane",
        "5TH McKay\nST": "5Th McKay St",
        " ": "",
        None: None,
    }
    assert apply_rule(spark, text.soften_capitals, expected) == expected


def test_strip_preserves_long_inner_whitespace_without_hanging(spark):
    stripped = "a" + " " * 500_000 + "b"
    assert apply_rule(spark, text.strip, [f" {stripped} "]) == {
        f" {stripped} ": stripped
    }
