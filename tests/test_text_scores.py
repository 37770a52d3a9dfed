"""Text overlap scores against hand-worked vectors and a brute-force LCS."""

import itertools
import math

from shelfcast.functions import text


def test_vectors():
    r1, r2, rl, rlsum, b = text.overlap_scores([["d", "c"]], [["b", "c"]])
    assert (r1, r2, rl, rlsum) == (0.5, 0.0, 0.5, 0.5)
    assert text.overlap_scores([["a", "b"]], [["a", "b"]])[4] == 0.0
    four = [["w", "x", "y", "z"]]
    assert math.isclose(text.overlap_scores(four, four)[4], 1.0)


def _lcs_brute(a, b):
    best = 0
    for k in range(len(a) + 1):
        for combo in itertools.combinations(range(len(a)), k):
            sub = [a[i] for i in combo]
            it = iter(b)
            if all(tok in it for tok in sub):
                best = max(best, k)
    return best


def test_lcs_matches_brute_force():
    cases = [("abcab", "bacba"), ("aaaa", "aa"), ("xyz", "zyx"), ("", "abc")]
    for a, b in cases:
        assert text.lcs_table(list(a), list(b))[len(a)][len(b)] == _lcs_brute(list(a), list(b))
