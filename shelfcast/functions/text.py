"""Text overlap scores of one predicted text against one reference text.

Texts arrive as token lists (Spark tokenises them).  ROUGE-N is the F-measure
of clipped n-gram overlap; ROUGE-L the F-measure of the longest common
subsequence; ROUGE-Lsum the same over newline-separated sentences, taking the
union of each reference sentence's common subsequences; BLEU is the
geometric mean of clipped 1- to 4-gram precisions times the brevity
penalty, without smoothing (a missing n-gram order gives 0).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence


def ngrams(tokens: Sequence[str], n: int) -> Counter:
    return Counter(tuple(tokens[i:i + n]) for i in range(len(tokens) - n + 1))


def _f1(overlap: float, n_pred: int, n_ref: int) -> float:
    if overlap == 0 or n_pred == 0 or n_ref == 0:
        return 0.0
    p, r = overlap / n_pred, overlap / n_ref
    return 2 * p * r / (p + r)


def rouge_n(pred: Sequence[str], ref: Sequence[str], n: int) -> float:
    a, b = ngrams(pred, n), ngrams(ref, n)
    return _f1(sum((a & b).values()), sum(a.values()), sum(b.values()))


def lcs_table(a: Sequence[str], b: Sequence[str]) -> list[list[int]]:
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        row, prev = table[i], table[i - 1]
        for j, y in enumerate(b, 1):
            row[j] = prev[j - 1] + 1 if x == y else max(prev[j], row[j - 1])
    return table


def rouge_l(pred: Sequence[str], ref: Sequence[str]) -> float:
    return _f1(lcs_table(pred, ref)[len(pred)][len(ref)], len(pred), len(ref))


def _lcs_members(a: Sequence[str], b: Sequence[str]) -> set[int]:
    """Positions of ``a`` on one longest common subsequence with ``b``."""
    table = lcs_table(a, b)
    i, j, out = len(a), len(b), set()
    while i and j:
        if a[i - 1] == b[j - 1]:
            out.add(i - 1)
            i, j = i - 1, j - 1
        elif table[i - 1][j] >= table[i][j - 1]:
            i -= 1
        else:
            j -= 1
    return out


def rouge_lsum(pred_sents: Sequence[Sequence[str]], ref_sents: Sequence[Sequence[str]]) -> float:
    pred_all = [t for s in pred_sents for t in s]
    n_pred, n_ref = len(pred_all), sum(len(s) for s in ref_sents)
    pred_counts = Counter(pred_all)
    ref_counts = Counter(t for s in ref_sents for t in s)
    hits = 0
    for ref in ref_sents:
        union: set[tuple[int, int]] = set()
        for k, sent in enumerate(pred_sents):
            union |= {(k, pos) for pos in _lcs_members(sent, ref)}
        for k, pos in sorted(union):
            token = pred_sents[k][pos]
            if pred_counts[token] > 0 and ref_counts[token] > 0:
                hits += 1
                pred_counts[token] -= 1
                ref_counts[token] -= 1
    return _f1(hits, n_pred, n_ref)


def bleu(pred: Sequence[str], ref: Sequence[str], max_order: int = 4) -> float:
    if not pred:
        return 0.0
    logs = []
    for n in range(1, max_order + 1):
        a, b = ngrams(pred, n), ngrams(ref, n)
        total = sum(a.values())
        hit = sum((a & b).values())
        if total == 0 or hit == 0:
            return 0.0
        logs.append(math.log(hit / total))
    brevity = 1.0 if len(pred) > len(ref) else math.exp(1 - len(ref) / len(pred))
    return brevity * math.exp(sum(logs) / max_order)


def overlap_scores(pred_sents: Sequence[Sequence[str]], ref_sents: Sequence[Sequence[str]]
                   ) -> tuple[float, float, float, float, float]:
    """(rouge1, rouge2, rougeL, rougeLsum, bleu) of one text pair."""
    pred = [t for s in pred_sents for t in s]
    ref = [t for s in ref_sents for t in s]
    return (rouge_n(pred, ref, 1), rouge_n(pred, ref, 2), rouge_l(pred, ref),
            rouge_lsum(pred_sents, ref_sents), bleu(pred, ref))
