"""Operators against direct versions, on made-up rows with odd cases and on the small tables."""

import gzip
import hashlib
import io
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from racelens.llm import (decontamination, licenses, line_cleaning, packing, pii, simhash, suffix_dedup, tables, token_index,
                          tokens, warc, window_dedup, words)
from racelens.llm.shared import new_folder
from tests.llm import plain


def made_up_texts():
    """Invented word salad: copies, near copies, shared passages, and texts that are odd in some way."""
    rng = random.Random(5)
    vocabulary = ["ab", "the", "of", "Ünder", "x,", "stone", "river.", "12", "été", "go"] + [f"w{i}" for i in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    long, shared, short = prose(3000), prose(70), prose(20)
    texts = [prose(rng.randint(1, 200)) for _ in range(60)]
    texts += [long, long, long.replace("stone", "rock", 1), texts[3], texts[3] + " end", f"{prose(30)} {shared} {prose(9)}",
              f"{shared}\n{prose(40)}", f"{prose(5)}\t{shared}", f"{short} {prose(60)}", f"{prose(60)}  {short} "]
    return texts + [None, "", " ", "\n\n", "one", "Two words", "a b c d e f g " * 40, "line one is here.\nline one is here.\n\n x", "  lead", "tail \n",
                    "<|endoftext|> a", "it's\n'll  go\r\n\x0b.", "\x1c odd \x85 space", "字" * 50, "😀 " * 20, "z" * 5000]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    random.Random(1).shuffle(texts)
    return [(3 * i - 40, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns that operators use themselves."""
    wide = spark.createDataFrame(rows, "doc_id long, text string").withColumns({
        "n_words": F.lit("x"), "start": F.lit(None).cast("int"), "spans": F.lit(1.5), "root": F.col("doc_id"), "key": F.lit("k")})
    return wide.repartition(5).persist()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def unnamed(spark):
    """Rows with a null id or the same id, some of them equal."""
    text = " ".join(f"w{i}" for i in range(80))
    return spark.createDataFrame([(None, text), (None, None), (7, text), (7, text), (7, "other words"), (9, text)], "doc_id long, text string")


def test_token_shards_hold_every_id(spark, docs, rows, empty, unnamed):
    plain_tokenizer = Tokenizer.from_file(tables.tokenizer())
    wanted, start = [], 0
    for doc_id, text in sorted(rows):
        ids = [*plain_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        wanted.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_index.token_index(spark, docs, tables.tokenizer(), 2).collect())) == wanted
    assert token_index.token_index(spark, empty, tables.tokenizer(), 2).count() == 0
    found = token_index.token_index(spark, unnamed, tables.tokenizer(), 2).orderBy("start").collect()
    assert [x.doc_id for x in found] == [None, None, 7, 7, 7, 9]


def test_token_shard_gives_any_document(spark, docs, rows):
    folder = new_folder(spark, "shards")
    shards = token_index.write_token_shards(docs.coalesce(1), folder, tables.tokenizer(), 2).collect()
    texts, seen = dict(rows), 0
    for row in shards:
        with token_index.TokenShard(folder, row.file) as shard:
            for i in range(0, row.n_docs, 7):
                own = Tokenizer.from_file(tables.tokenizer()).encode(texts[shard.doc_id(i)] or "", add_special_tokens=False).ids
                assert shard.document(i).tolist() == [*own, 2]
                seen += 1
    assert seen


def test_special_tokens_in_texts():
    ids = lambda special_as_text: tokens.encoder(tables.tokenizer(), special_as_text).ids("a <|endoftext|> b").tolist()
    assert len(ids(False)) == 4 and 50256 in ids(False)
    assert len(ids(True)) == 9 and 50256 not in ids(True)


@pytest.mark.parametrize("n, top", [(0, 1), (1, 9), (50, 3), (3000, 10**6), (900, 2**62)])
def test_elias_fano_round_trip(n, top):
    numbers = np.sort(np.random.default_rng(n).integers(-top, top, n))
    packed = token_index.EliasFano(token_index.EliasFano.pack(numbers))
    assert packed.all().tolist() == numbers.tolist() == [packed[i] for i in range(n)]


def test_fingerprints_and_groups(docs, rows, empty, unnamed):
    found = {x.doc_id: (x.fingerprint % (1 << 64), x.component_id) for x in simhash.near_duplicates(docs, 3, 3).collect()}
    prints = [(i, plain.simhash(text)) for i, text in rows]
    group = plain.groups(prints)
    assert found == {i: (x, group[i]) for i, x in prints}
    assert len(set(group.values())) < len(rows)
    assert simhash.near_duplicates(empty, 3, 3).count() == 0
    assert Counter(x.component_id for x in simhash.near_duplicates(unnamed, 3, 3).collect())[7] >= 4


def test_links_of_crowded_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 20)
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(5)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(60)}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    prints = [(signed(x), x) for x in values]
    found = simhash.components(simhash.links(spark.createDataFrame([(x,) for x, _ in prints], "fingerprint long"), 3)).collect()
    group = plain.groups(prints)
    assert {x.node: x.root for x in found} == {a: b for a, b in group.items() if a != b}


@pytest.mark.parametrize("n", [10, 10**9, 10**12])
def test_shards_hold_every_link(n):
    masks = simhash.shard_masks(n, 3)
    rng = random.Random(n)
    changes = [sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(2000)]
    assert all(any(not change & mask for mask in masks) for change in changes)
    assert n >> min((x % (1 << 64)).bit_count() for x in masks) <= simhash.EVEN_SHARD and len(masks) <= 20


def test_links_by_more_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "EVEN_SHARD", -1)
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(9)}
    prints = [(x - (x >> 63 << 64), x) for x in values]
    found = simhash.components(simhash.links(spark.createDataFrame([(x,) for x, _ in prints], "fingerprint long"), 3)).collect()
    assert {x.node: x.root for x in found} == {a: b for a, b in plain.groups(prints).items() if a != b}


def test_benchmark_items_in_documents(spark, docs, empty):
    rng = random.Random(3)
    prose = lambda n: [f"b{rng.randint(0, 400)}" for _ in range(n)]
    items = [(i, prose(rng.randint(8, 60))) for i in range(40)]
    changed = lambda x: [*x[:-1], "changed"]
    texts = [(i, " ".join(prose(50) + x + prose(rng.randint(0, 300)))) for i, x in items[:20]]
    texts += [(100 + i, " ".join(prose(300) + changed(x))) for i, x in items[:20]] + [(200 + i, " ".join(x[:len(x) // 2])) for i, x in items]
    texts += [(300, None), (301, ""), (302, " ".join(items[0][1]).upper().replace(" ", ", "))]
    table = spark.createDataFrame([(i, " ".join(x), None) for i, x in items] + [(90, None, None), (91, "b1 b2", None)],
                                  "item_id long, question string, answer string")
    found = decontamination.benchmark_matches(spark.createDataFrame(texts, "doc_id long, text string"), table).collect()
    wanted = set()
    for doc_id, text in texts:
        there = set(decontamination.shingles(decontamination.words_of(text)))
        for i, x in items:
            own = set(decontamination.shingles([w.encode() for w in x]))
            if len(own & there) >= 0.8 * len(own):
                wanted.add((doc_id, i))
    assert {(x.doc_id, x.item_id) for x in found} == wanted and len(wanted) >= 40
    assert decontamination.benchmark_matches(empty, table).count() == 0
    assert decontamination.benchmark_matches(docs, table.where("false")).count() == 0


def test_answers_must_stand_near_the_question(spark):
    question = "which of the two rivers is the longer one"
    table = spark.createDataFrame([(1, question, "the northern"), (2, question, "neither")], "item_id long, question string, answer string")
    texts = spark.createDataFrame([(5, f"so {question} the northern one")], "doc_id long, text string")
    assert [x.item_id for x in decontamination.benchmark_matches(texts, table).collect()] == [1]


def test_short_questions_need_their_answer(spark):
    items = [(1, "Who wrote it?", "Ada Example"), (2, "Who wrote it?", "Bo"), (3, "Who wrote it?", None), (4, "why", "because"), (5, None, "Bo"), (6, "?", "Bo")]
    texts = [(1, "filler " * 90 + "so who wrote it? Ada Example did" + " more" * 90), (2, "who wrote it, and why"), (3, "Ada Example"), (4, "why? Because."), (5, "who wrote Bo it")]
    found = decontamination.benchmark_matches(spark.createDataFrame(texts, "doc_id long, text string"),
                                              spark.createDataFrame(items, "item_id long, question string, answer string")).collect()
    assert sorted((x.doc_id, x.item_id) for x in found) == [(1, 1), (4, 4)]


@pytest.mark.parametrize("open_windows, padding", [(4, 0.05), (packing.OPEN_WINDOWS, 0.01)])
def test_packing_places_every_id_once(docs, rows, empty, unnamed, open_windows, padding):
    found = packing.pack_documents(docs, tables.tokenizer(), 0, 256, open_windows).collect()
    encoder = packing.encoder(tables.tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for x in found:
        pieces[x.doc_id].append(x)
        sequences[x.sequence_id].append(x)
    assert pieces.keys() == dict(rows).keys()
    for doc_id, text in rows:
        own = sorted(pieces[doc_id], key=lambda x: x.start)
        assert b"".join(x.ids for x in own) == encoder.ids(text).tobytes() + bytes(2)
        assert [x.start for x in own] == [0, *np.cumsum([x.length for x in own])[:-1]]
        assert {x.doc_tokens for x in own} == {sum(x.length for x in own)}
    for own in sequences.values():
        own.sort(key=lambda x: x.offset)
        assert [x.offset for x in own] == [0, *np.cumsum([x.length for x in own])[:-1]] and sum(x.length for x in own) <= 256
    assert len(sequences) <= (1 + padding) * sum(x.length for x in found) / 256 + 1
    assert packing.pack_documents(empty, tables.tokenizer(), 0).count() == 0
    assert packing.pack_documents(unnamed, tables.tokenizer(), 0).count() == 6


def test_licenses():
    mit = f"{licenses.SENTENCES['mit-grant']}\n\n{licenses.SENTENCES['mit-condition']}"
    comment = "\n".join("# " + x for x in mit.replace("software and", "software\nand").split("\n"))
    assert [x[0] for x in licenses.licenses(mit)] == [x[0] for x in licenses.licenses(comment)] == ["MIT"]
    assert licenses.licenses("No mark before\nReleased under the MIT License.\nNor after")[0][:2] == ("MIT", "mit-notice")
    bsd = [licenses.SENTENCES[x] for x in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")]
    assert [x[0] for x in licenses.licenses(" ".join(bsd))] == ["BSD-3-Clause"]
    assert [x[0] for x in licenses.licenses(" ".join(bsd[:3]))] == ["BSD-2-Clause"]
    assert licenses.licenses(" ".join(reversed(bsd))) == [] and licenses.licenses("A license to sing.") == licenses.licenses(None) == []
    assert all(any(x in licenses.normalised(y) for x in licenses.MARKERS) for y in licenses.SENTENCES.values())


def test_every_license_sentence_and_rule_is_found():
    for name, text in licenses.SENTENCES.items():
        assert [x[2] for x in licenses.known_sentences(text)] == [name]
    for license_, names in licenses.RULES:
        text = "\n".join(licenses.SENTENCES[x] for x in names)
        assert [x[:2] for x in licenses.licenses(text)] == [(license_, " ".join(names))]
    header = ("// This program is free software; you can redistribute it and/or modify\n// it under the terms of the GNU General Public License as "
              "published by\n// the Free Software Foundation; either version 3 of the License, or\n// (at your option) any later version.\n")
    assert licenses.licenses(f"int x;\n\n{header}") == [("GPL-3.0-or-later", "gpl-3-later", 1, 3)]
    assert licenses.licenses("Licensed under the Apache License, Version 2.0.\nThe License")[0][:2] == ("Apache-2.0", "apache-notice")


GPL = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} General Public License as published by\n"
       "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")


@pytest.mark.parametrize("text, license_", [
    (GPL.format("Affero"), "AGPL-3.0-or-later"), (GPL.format("Lesser"), "LGPL-3.0-or-later"),
    ("* This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser General Public\n * License as published by "
     "the Free Software Foundation; either\n * version 2.1 of the License, or (at your option) any later version.", "LGPL-2.1-or-later"),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007", "GPL-3.0"),
    ("                                 Apache License\n                           Version 2.0, January 2004\n        http://www.apache.org/licenses/", "Apache-2.0"),
    ("// SPDX-License-Identifier: MIT\nint x;", "MIT"), ("# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0)", "GPL-2.0-only"),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", "CC-BY-3.0"),
    ("Text here. This software is released under the MIT license.", "MIT"), ("The code is available under the terms of the GNU GPL v3", "GPL-3.0"),
    ("This project is licensed under the MIT License - see the LICENSE file for details.", "MIT")])
def test_common_notices(text, license_):
    assert [x[0] for x in licenses.licenses(text)] == [license_]


def test_notices_that_are_none():
    for text in ("The film was released under the title of Mitten.", "They travelled under a licence to sing.", "Released under pressure. Licensed by nobody."):
        assert licenses.licenses(text) == []


def test_changed_and_distant_sentences():
    """Each long sentence with a word changed, and rules with other text between their sentences."""
    for license_, names in licenses.RULES:
        long = [x for x in names if len(licenses.normalised(licenses.SENTENCES[x]).split()) >= 25]
        if long == names:
            changed = [" ".join([*(words := licenses.SENTENCES[x].split())[:-3], "really", *words[-3:]]) for x in names]
            assert license_ in [x[0] for x in licenses.licenses(("\n\n" + "Another sentence stands here. " * 9).join(changed))], names


@pytest.mark.parametrize("clause", [
    "Neither the name of Example Corp. nor the names of its\n   contributors may be used", "The name\n of Ann Example may not be used",
    "Neither the names of the copyright holders nor the names of their contributors may be used"])
def test_bsd_clause_with_a_named_owner(clause):
    """The owners are invented."""
    bsd = "\n".join(licenses.SENTENCES[x] for x in ("bsd-grant", "bsd-source", "bsd-binary"))
    last = f"3. {clause} to endorse or promote products derived from this software without specific prior written permission."
    assert [x[0] for x in licenses.licenses(f"{bsd}\n{last}")] == ["BSD-3-Clause"]


def test_license_table(docs, empty, spark):
    texts = spark.createDataFrame([(1, "Licensed under CC BY-NC 4.0."), (None, "x"), (2, None)], "doc_id long, text string")
    assert [(x.doc_id, x.license) for x in licenses.find_licenses(texts).collect()] == [(1, "CC-BY-NC-4.0")]
    assert licenses.find_licenses(docs).count() == licenses.find_licenses(empty).count() == 0


def test_repeated_windows_are_removed(docs, rows, empty, unnamed):
    found = {x.doc_id: (x.n_words, x.n_removed, hashlib.sha256(x.kept_text.encode()).hexdigest())
             for x in window_dedup.remove_repeated_windows(docs).collect()}
    assert found == plain.without_repeats(rows)
    assert window_dedup.remove_repeated_windows(empty).count() == 0
    assert sorted(x.n_removed for x in window_dedup.remove_repeated_windows(unnamed).collect()) == [0, 0, 0, 0, 0, 80]


def test_repeated_passages(docs, rows, empty, unnamed):
    found = suffix_dedup.repeated_passages(docs).collect()
    covered = Counter()
    for x in found:
        covered[x.doc_id] += x.end_word - x.first_word
        assert x.earlier_doc_id < x.doc_id and x.end_word - x.first_word >= 50
    assert dict(covered) == {i: n for i, (_, n, _) in plain.without_repeats(rows, 50).items() if n}
    assert suffix_dedup.repeated_passages(empty).count() == 0
    assert [x.doc_id for x in suffix_dedup.repeated_passages(unnamed).collect()] == [9]


def test_common_word_groups_come_last(spark, monkeypatch):
    """Every made-up text repeats one phrase between other words, so its word groups draw most windows."""
    monkeypatch.setattr(words, "COMMON", 2)
    rng = random.Random(8)
    prose = lambda n: [f"c{rng.randint(0, 60)}" for _ in range(n)]
    texts = [" ".join(sum((["by", "the", "way", *prose(4)] for _ in range(60)), [])) for _ in range(30)]
    rows = [(i, text) for i, text in enumerate([*texts, *(" ".join(prose(5) + x.split()[40:200]) for x in texts)])]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert words.group_order(table.select(F.col("text").cast("binary").alias("text")), 13, 3, 48).common.any()
    found = {x.doc_id: x.n_removed for x in window_dedup.remove_repeated_windows(table).collect()}
    assert found == {i: n for i, (_, n, _) in plain.without_repeats(rows).items()}
    covered = Counter()
    for x in suffix_dedup.repeated_passages(table).collect():
        covered[x.doc_id] += x.end_word - x.first_word
    assert covered == {i: n for i, (_, n, _) in plain.without_repeats(rows, 50).items() if n}


def test_quality_figures(docs, rows, empty):
    found = {x.doc_id: tuple(x)[1:] for x in line_cleaning.clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()}
    assert found == {i: plain.quality(text) for i, text in rows}
    assert line_cleaning.clean_lines(empty).count() == 0


def test_lines_are_judged_first(spark):
    good = "The river ran high that spring and nobody crossed it.\nWe waited for a week, then turned back home."
    menu = "Home | News | Sport | Weather | More"
    texts = [(1, good), (2, f"{menu}\n{good}\nSubscribe to our letter."), (3, "\n".join([" | ".join(f"Item{i}{j}" for j in range(6)) for i in range(9)] + [good]))]
    found = {x.doc_id: x for x in line_cleaning.clean_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert found[1].kept and found[1].kept_text == good
    assert found[2].kept and found[2].kept_text == good
    assert not found[3].kept and not found[3].base_failed


def test_columns_of_callers_stay(spark):
    names = ["_words", "_lines", "_kept", "_chars", "_added"]
    table = spark.createDataFrame([("a text", *names)], ["text", *names])
    assert line_cleaning.clean_lines(table).select(*names).collect() == [tuple(names)]


def test_personal_data_patterns():
    """All addresses and numbers here are invented."""
    rng = random.Random(4)
    parts = ["a.b@c.de", "@", "x@y", "user@mail.example.com", "1.2.3.4", "999.1.1.1", "10.0.0.300.4", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 123-4567", "+1", "+", " ", "\n", "é", ".", "-", "0", "0000.0.0.0", "12345678901234567890"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        assert pii.patterns(text) == plain.personal_data(text), text


def test_field_labels_repeated_numbers():
    """Learns from invented calls, then finds a phone number that comes back without its prefix."""
    rng = random.Random(6)
    rows, labels = [], []
    for _ in range(400):
        number = f"{rng.randint(200, 999)} {rng.randint(100, 999)} {rng.randint(1000, 9999)}"
        text = f"call +1 {number} or +1 {number} before {rng.randint(1, 99999)} of {rng.randint(100, 99999)} leave"
        field = pii.Field(text, pii.patterns(text))
        rows += np.hstack([field.features, field.neighbours()]).tolist()
        labels += field.labels
    weights = pii.learn(np.array(rows), np.array(labels))
    text = "call +1 555 014 2368 now, that is 555 014 2368 and not 77 of 900"
    base, spans = pii.personal_data(text, weights)
    assert [text[a:b] for _, a, b in base] == ["+1 555 014 2368"]
    assert set(base) <= set(spans) and [text[a:b] for _, a, b in set(spans) - set(base)] == ["555 014 2368"]
    assert pii.personal_data("nothing but 555 014 2368", weights) == ([], [])


def test_field_ties_numbers_in_other_forms():
    """All numbers are invented."""
    rng = random.Random(8)
    rows, labels = zip(*(pii.examples(f"call +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} for order {rng.randint(10**7, 10**9)}")
                         for _ in range(100)))
    weights = pii.learn(np.vstack(rows), np.concatenate(labels))
    for first, again in [("+17435553824", "7435553824"), ("+1 (743) 555-3824", "743-555-3824"), ("+1 (743) 555-3824", "743 555 3824"),
                         ("+1-743-555-3824", "7435553824"), ("+49 30 1234567", "030 1234567")]:
        for text in (f"call {first} now, or {again} then, not 2126667788", f"call {again} now, or {first} then, not 2126667788"):
            base, spans = pii.personal_data(text, weights)
            assert [text[a:b] for _, a, b in base] == [first]
            assert [(kind, text[a:b]) for kind, a, b in set(spans) - set(base)] == [("phone", again)], text
    assert pii.personal_data("order 2126667788 or 212 666 7788", weights) == ([], [])


def test_personal_data_table(docs, rows, empty, spark):
    assert {x.doc_id for x in pii.find_personal_data(docs).collect()} == dict(rows).keys()
    assert pii.find_personal_data(empty).count() == 0
    texts = spark.createDataFrame([(1, "é mail a.b@c.de now"), (None, None)], "doc_id long, text string")  # an invented address
    assert {tuple(x) for x in pii.mask_personal_data(texts).collect()} == {(1, "é mail [EMAIL] now"), (None, None)}


def test_archives_round_trip(spark):
    large, larger = "<p>" + "é" * 600, "<p>" + "b" * 2000
    pages = [(1, "http://a.example/", large), (2, "http://b.example/\r\nX: y", large), (5, None, large), (3, "u", "small"), (4, "u", "small"),
             (6, "u", None), (7, "u", ""), (8, "u", larger), (8, "u", larger), (None, "u", larger)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("stored", F.lit(1)).repartition(3)
    found = warc.archive_pages(spark, table).collect()
    wanted = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        refers_to = 5 if page_id in (1, 2) else None
        wanted.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers_to else "response", refers_to))
    order = lambda x: (x[0] is None, x[0] or 0)
    assert sorted(map(tuple, found), key=order) == sorted(wanted, key=order)
    assert warc.archive_pages(spark, table.where("false")).count() == 0


def test_damaged_archives_are_refused():
    record = warc.page_record(1, "u", b"text" * 300, None)
    data = warc.record_bytes(record) + warc.record_bytes(warc.page_record(2, "v", b"", None))
    assert [x.headers["WARC-Target-URI"] for x in warc.read_records(io.BytesIO(data))] == ["u", "v"]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(data[:-20])))


def test_archives_from_elsewhere(spark):
    """The records are made up: other digests or none, other letter case, a field over two lines, other kinds of records."""
    def member(fields, block):
        head = "".join(f"{x}\r\n" for x in ["WARC/1.0", *fields, f"content-length: {len(block)}"])
        return gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n")

    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>text</p>"
    sha256 = hashlib.sha256(page).hexdigest()
    members = [member(["WARC-Type: warcinfo", "WARC-Record-ID: <a:1>"], b"software: x\r\n"),
               member(["warc-type: response", "WARC-Record-ID: <a:2>", "WARC-Target-URI: http://a.example/", f"WARC-Block-Digest: sha256:{sha256}"], page),
               member(["WARC-Type: revisit", "WARC-Record-ID: <a:3>", "WARC-Profile: x", "\ty"], b"")]
    folder = new_folder(spark, "foreign")
    os.makedirs(folder.removeprefix("file:"))
    with open(f"{folder.removeprefix('file:')}/one.warc.gz", "wb") as file:
        file.write(b"".join(members))
    archives = spark.createDataFrame([("one.warc.gz",)], "file string")
    assert sorted(map(tuple, warc.read_archives(archives, folder).collect()), key=str) == [
        (None, 11, hashlib.sha1(b"<p>text</p>").hexdigest(), "response", None), (None, None, None, "revisit", None)]
    index = warc.index_archives(archives, folder)
    assert [(x.record_id, x.offset, x.length) for x in index.sort("offset").collect()] == [
        (f"<a:{i + 1}>", sum(map(len, members[:i])), len(x)) for i, x in enumerate(members)]
    found = warc.fetch_records(index.where("record_id <> '<a:1>'"), folder).sort("offset").collect()
    assert [bytes(x.block) for x in found] == [page, b""] and found[1].headers["warc-profile"] == "x y"
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(member([f"WARC-Block-Digest: sha256:{sha256}"], page + b" "))))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    n = spark.read.parquet(f"{path}/documents.parquet").count()
    for query in (tables.token_shards, tables.near_duplicates, tables.repeated_windows_removed, tables.line_quality, tables.personal_data):
        assert query(spark, path).count() == n
    assert tables.archived_pages(spark, path).count() == spark.read.parquet(f"{path}/pages.parquet").count()
    for query in (tables.benchmark_leaks, tables.packed_sequences, tables.license_findings, tables.repeated_passages):
        assert query(spark, path).count() > 0
