from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.token_counts import PieceCounter, count_tokens


def greedy(word, pieces):
    """Cut the longest piece off the front until nothing is left; one token if that fails."""
    n = 0
    while word:
        for k in range(len(word), 0, -1):
            if word[:k] in pieces:
                break
        else:
            return 1
        word, n = word[k:], n + 1
    return n


letters = st.text("abc", min_size=1, max_size=6).map(str.encode)


@given(st.sets(letters, max_size=25), st.lists(letters | st.text("abc", max_size=30).map(str.encode), max_size=12))
@settings(max_examples=500, deadline=None)
def test_counts_equal_greedy_longest_match(pieces, words):
    counter = PieceCounter(pieces)
    assert [counter[w] for w in words] == [greedy(w, pieces) for w in words]


def test_documents(make_docs):
    pieces = [b" ab", b"a", b"b", b" ", b"c\xc3", b"\xa9"]
    rows = [(1, "ab abb\tab"), (2, None), (3, ""), (4, "xyz cé"), (None, " \n "), (5, "ab " * 100_000), (5, "ab")]
    got = sorted((r.doc_id or 0, r.n_words, r.n_tokens) for r in count_tokens(make_docs(rows), pieces).collect())
    assert got == [(0, 0, 0), (1, 3, 4), (2, 0, 0), (3, 0, 0), (4, 2, 4), (5, 1, 1), (5, 100_000, 100_000)]
    assert count_tokens(make_docs([]), pieces).count() == 0
