import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.words import Characters

CJK_CHARS = "日本のカ𠀋"


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(f"aÉ7한 \n.。😀{CJK_CHARS}", max_size=12), min_size=1, max_size=4),
    st.booleans(),
)
def test_word_tokenization_matches_reference_regex(texts, include_punctuation):
    pattern = (
        rf"[{CJK_CHARS}]|[^\s{CJK_CHARS}]+"
        if include_punctuation
        else rf"[{CJK_CHARS}]|[^\W{CJK_CHARS}]+"
    )
    word_spans = Characters.of(pa.array(texts)).words(include_punctuation)
    joined_text = "\n".join(texts)
    tokens = [
        joined_text[start:end] for start, end in zip(word_spans.starts, word_spans.ends)
    ]
    assert [tokens[start:end] for start, end in pairwise(word_spans.bounds)] == [
        re.findall(pattern, text) for text in texts
    ]
