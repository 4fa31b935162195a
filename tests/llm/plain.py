"""Slow, direct versions of the operators, to compare results with."""

import hashlib
import re
from itertools import combinations

import xxhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORDS.findall(text or "")


def simhash(text, shingle=3):
    own = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not own:
        return 0
    parts = [" ".join(own[i:i + shingle]) for i in range(max(1, len(own) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius=3):
    """Smallest reachable id by id, from (id, fingerprint) pairs."""
    root = {i: i for i, _ in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for (a, x), (b, y) in combinations(prints, 2):
        if (x ^ y).bit_count() <= radius:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: find(i) for i, _ in prints}


def without_repeats(docs, size=13):
    """Number of words, words removed and the rest's checksum by id, from (id, text) pairs."""
    first = {}
    own = {i: words(text) for i, text in docs}
    for i in sorted(own):
        for j in range(len(own[i]) - size + 1):
            first.setdefault(tuple(own[i][j:j + size]), i)
    out = {}
    for i, x in own.items():
        gone = {k for j in range(len(x) - size + 1) if first[tuple(x[j:j + size])] < i for k in range(j, j + size)}
        kept = " ".join(w for k, w in enumerate(x) if k not in gone)
        out[i] = (len(x), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def quality(text):
    own, lines, size = words(text), [x for x in (text or "").split("\n") if words(x)], 5
    windows = [tuple(own[i:i + size]) for i in range(len(own) - size + 1)]
    repeated = {k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(i, i + size)}
    failed = len(own) < 10 or 100 * len(repeated) > 20 * len(own)
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def _luhn(digits):
    total = 0
    for i, x in enumerate(reversed([int(x) for x in digits])):
        total += x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x)
    return total % 10 == 0


def personal_data(text):
    digits = lambda x: re.sub("[^0-9]", "", x)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(y) <= 255 for y in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and _luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    ]
    return [(kind, *m.span()) for kind, rule, good in rules for m in re.finditer(rule, text or "") if good(m[0])]
