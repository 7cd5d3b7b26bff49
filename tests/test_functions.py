"""Text normalization against a plain Python statement of the same rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from agora.functions.expressions import squash_space, strip_space

# Letters with special lowercase rules, a no-break space (not white space here) and the four
# white-space characters, so every branch of the rules is drawn often.
ALPHABET = "aBzЯяİΣσς \t\n\r x"


def _squash(s: str) -> str:
    lowered = s.replace("İ", "i").replace("Σ", "σ").lower()
    return re.sub(r"[ \t\n\r]+", " ", lowered).strip(" \t\n\r")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=200))
def test_squash_and_strip_match_python(spark, texts):
    texts = texts + [None, "", "   ", "\t\n", "  a  b  "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(squash_space("t").alias("sq"), strip_space("t").alias("st")).collect()
    for t, row in zip(texts, got):
        assert row.sq == (None if t is None else _squash(t)), repr(t)
        assert row.st == (None if t is None else t.strip(" \t\n\r")), repr(t)
