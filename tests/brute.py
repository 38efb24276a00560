"""Plain-Python versions of the study, used as brute-force checks in tests.

They follow the study's definitions directly (Python ``re``, a textbook
Levenshtein, exhaustive signed-rank enumeration) and share no code with the
Spark implementation.
"""

from __future__ import annotations

import itertools
import math
import re
import string
from collections import defaultdict

_RT = re.compile(r"\bRT\b")
_TAG_SPAN = re.compile(r"[#@].+\s")
_TAG_TOKEN = re.compile(r"https?://\S*|(?<!\w)[#@]\S+")
_PUNCT = re.compile("[%s]" % re.escape(string.punctuation))

BUCKETS = ("night", "morning", "afternoon", "evening")
PAIR_ORDER = ("morning", "afternoon", "evening", "night")


def clean(text, mode="span"):
    if text is None:
        return None
    t = _RT.sub("", text).lower()
    t = (_TAG_SPAN if mode == "span" else _TAG_TOKEN).sub("", t)
    return _PUNCT.sub("", t)


def levenshtein(a: str, b: str, limit: int | None = None) -> int:
    """Textbook dynamic programme; stops once every cell of a row exceeds ``limit``."""
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        if limit is not None and min(cur) > limit:
            return limit + 1
        prev = cur
    return prev[-1]


def nearest(tokens_by_lang, words_by_lang, max_len_diff=1, max_dist=3):
    """{(lang, token): (sorted words, distance)} by exhaustive search within the blocks."""
    out = {}
    for lang, toks in tokens_by_lang.items():
        words = words_by_lang.get(lang, set())
        by_first = defaultdict(list)
        for w in words:
            if w:
                by_first[w[0]].append(w)
        for tok in toks:
            best, best_d = [], None
            for w in by_first.get(tok[0], []):
                if abs(len(w) - len(tok)) > max_len_diff:
                    continue
                d = levenshtein(tok, w, max_dist)
                if d > max_dist:
                    continue
                if best_d is None or d < best_d:
                    best, best_d = [w], d
                elif d == best_d:
                    best.append(w)
            if best_d is not None:
                out[(lang, tok)] = (sorted(set(best)), best_d)
    return out


def local_bucket(timestamp_ms, utc_offset):
    if timestamp_ms is None or not re.fullmatch(r"-?[0-9]+", timestamp_ms):
        return None
    ms = int(timestamp_ms) + utc_offset * 1000
    hour = (ms // 3_600_000) % 24
    return BUCKETS[hour // 6], hour


def signed_rank(diffs):
    """(n_pairs, n, W+, p) following the study's definition."""
    d = [int(math.copysign(math.floor(abs(x) * 1e9 + 0.5), x)) for x in diffs]
    nz = [x for x in d if x != 0]
    n = len(nz)
    if n == 0:
        return len(d), 0, None, None
    mags = sorted(abs(x) for x in nz)
    rank_of = {}
    i = 0
    while i < n:
        j = i
        while j < n and mags[j] == mags[i]:
            j += 1
        rank_of[mags[i]] = (i + 1 + j) / 2.0
        i = j
    w = sum(rank_of[abs(x)] for x in nz if x > 0)
    ties = [mags.count(m) for m in set(mags)]
    if n <= 50 and len(d) == n and max(ties) == 1:
        counts = [1] + [0] * (n * (n + 1) // 2)
        for k in range(1, n + 1):
            counts = [c + (counts[i - k] if i >= k else 0) for i, c in enumerate(counts)]
        p = sum(counts[: int(w) + 1]) / 2.0**n
    else:
        var = n * (n + 1) * (2 * n + 1) / 24.0 - sum(t**3 - t for t in ties) / 48.0
        z = (w - n * (n + 1) / 4.0) / math.sqrt(var)
        p = 0.5 * math.erfc(-z / math.sqrt(2))
    return len(d), n, w, p


def exact_subsets(n):
    counts = defaultdict(int)
    for r in range(n + 1):
        for c in itertools.combinations(range(1, n + 1), r):
            counts[sum(c)] += 1
    return counts
