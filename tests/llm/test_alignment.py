"""Token alignment against a version that looks at one document after another."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from racelens.llm import alignment, tables


@pytest.fixture(scope="module")
def paths():
    return tables.tokenizer(), os.path.join(os.environ["TOKENIZER_DIR"], tables.OTHER_TOKENIZER)


def token_ends(pieces):
    return np.cumsum(list(map(len, pieces)), dtype=int).tolist()


def plain_alignment(rows, path_a, path_b):
    a_side, b_side = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a_side.encode_special_tokens = True
    spelled = alignment._byte_characters()
    bytes_a = lambda i: bytes(spelled[c] for c in a_side.id_to_token(i))
    bytes_b = lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()
    found, holders = [], defaultdict(set)
    for number, (_, text) in enumerate(rows):
        whole = f" {text}".encode() if text else b""
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if not b"".join(map(bytes_a, a)) == whole == b"".join(map(bytes_b, b)):
            a = b = []
        ends_a, ends_b = token_ends(map(bytes_a, a)), token_ends(map(bytes_b, b))
        cuts = sorted(set(ends_a) & set(ends_b))
        side = lambda ids, ends, start, end: ",".join(str(i) for i, x in zip(ids, ends, strict=True) if start < x <= end)
        groups = [f"{side(a, ends_a, x, y)}|{side(b, ends_b, x, y)}" for x, y in zip([0, *cuts], cuts, strict=False)] if len(whole) < 3000 else None
        links = [(a[np.searchsorted(ends_a, x)], b[np.searchsorted(ends_b, x)]) for x in sorted(set(ends_a) | set(ends_b))]
        for pair in links:
            holders[pair].add(number)
        found.append((a, b, cuts, links, groups))
    best = Counter()
    for (a, _), docs in holders.items():
        best[a] = max(best[a], len(docs))
    count = lambda pair: len(holders[pair])
    return [(doc_id, len(a), len(b), len(cuts), len(links), sum(count(x) == best[x[0]] for x in links), sum(map(count, links)),
             groups if groups is None else hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for (doc_id, _), (a, b, cuts, links, groups) in zip(rows, found, strict=True)]


def made_up_texts():
    rng = random.Random(4)
    syllables = ["the", "on", "tion", "ß", "é", "字", ".", ",", "\n", "  ", " ", " ", " ", "12", "'s", "\t", "😀"]
    texts = ["".join(rng.choices(syllables, k=rng.randint(1, 80))) for _ in range(120)]
    return [*texts, *texts[:30], None, "", " ", "  ", "x ", "x  ", " x", "\n a", "▁x", "a▁b", "</s> <|endoftext|> <0x41>", "a\x00b", "\x1c z", "é́ ﬁ ẞ",
            "\x85 a", "\u3000b \u3000c", "z" * 5000, "word " * 2000]


def agree(found, rows, paths):
    found, wanted = sorted(map(tuple, found.collect()), key=repr), sorted(plain_alignment(rows, *paths), key=repr)
    assert len(found) == len(wanted)
    for one, other in zip(found, wanted, strict=True):
        assert one[:7] == other[:7] and other[7] in (None, one[7])


def test_made_up_texts(spark, paths):
    rows = list(enumerate(made_up_texts()))
    agree(alignment.align_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), *paths), rows, paths)


def test_many_runs_and_merges(spark, paths, monkeypatch):
    """Small runs, blocks and merges, as in a large corpus."""
    rows = list(enumerate(made_up_texts()))
    aligner = alignment.aligner(*paths)
    whole, runs = [], defaultdict(list)
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 20)
    for number in range(0, len(rows), 10):
        part = [links for _, _, links in aligner.align([text for _, text in rows[number:number + 10]])]
        whole += [np.unique(x) for x in part]
        for run in alignment._sorted_run(np.concatenate([x * 10 + i for i, x in enumerate(part)]), 10, aligner.size_b):
            runs[run["part"]].append(run["counts"])
    counts = {}
    for blocks in runs.values():
        halves = [alignment._blocks(*alignment._merged(x)) for x in (blocks[::2], blocks[1::2]) if x]
        pairs, docs = alignment._merged(halves)
        assert (np.diff(pairs) > 0).all()
        counts |= dict(zip(pairs.tolist(), docs.tolist(), strict=True))
    assert counts == Counter(np.concatenate(whole).tolist())


def test_odd_tables(spark, paths):
    rows = [(None, "one two"), (7, "one two"), (7, "one two"), (8, None)]
    table = spark.createDataFrame([(*x, 1, "x") for x in rows], "doc_id long, text string, part int, counts string")
    agree(alignment.align_documents(table, *paths), rows, paths)
    assert alignment.align_documents(table.where("false"), *paths).count() == 0


def test_a_very_long_text(spark, paths):
    text = " ".join(f"w{i % 90_000}" for i in range(800_000))
    assert len(text) > 4 << 20
    found = alignment.align_documents(spark.createDataFrame([(1, text), (2, "w1 w2")], "doc_id long, text string"), *paths).collect()
    one, two = sorted(found)
    assert one.n_groups >= 800_000 and one.count_sum > one.n_links and two.count_sum == 2 * two.n_links


def test_any_number_of_new_words(paths):
    # Numbers of words around those at which the memory for them grows.
    for n in (1023, 1024, 1025, 2047, 2048, 2049, 4096, 4099):
        (counts, _, links), = alignment.Aligner(*paths).align([" ".join(f"w{i}" for i in range(n))])
        assert counts[3] == len(links) >= n
