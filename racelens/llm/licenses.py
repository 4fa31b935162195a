"""Licence texts and notices in documents, recognised sentence by sentence.

Each known licence sentence has an identifier. A document becomes the sequence of
identifiers of the sentences that it holds, and licences are ordered rules over such
identifiers, so wording between the sentences, line breaks, comment marks and case don't
matter. A long sentence is also known with small changes. Notices that only name a licence
("released under the MIT license") are one kind of sentence, with the name as its identifier.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-notice-3": "This project is licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
                 "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
                 "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                     "of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-notice": "Licensed under the BSD License.",
    "bsd-2-notice": "Licensed under the BSD 2-Clause License.",
    "bsd-3-notice": "Licensed under the BSD 3-Clause License.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
                  "disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                   "products derived from this software without specific prior written permission.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-basis": "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                    "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-3-notice-2": "Licensed under the GNU General Public License v3.0.",
    "gpl-2-notice": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                   "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                   "option) any later version.",
    "gpl-2-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                   "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                   "option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
                    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "lgpl-3-later": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                    "option) any later version.",
    "lgpl-2.1-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                      "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
                      "option) any later version.",
    "agpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                    "option) any later version.",
    "gpl-3-title": "GNU General Public License Version 3, 29 June 2007",
    "gpl-2-title": "GNU General Public License Version 2, June 1991",
    "lgpl-3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "lgpl-2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "agpl-3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "apache-title": "Apache License Version 2.0, January 2004",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "lgpl-3-notice": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "agpl-3-notice": "This work is licensed under the GNU Affero General Public License, version 3.",
    "mpl-2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-nd-notice": "Licensed under CC BY-ND 4.0.",
    "cc-by-nc-sa-notice": "Licensed under CC BY-NC-SA 4.0.",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc0-notice": "This work is dedicated to the public domain under the CC0 1.0 license.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
}

#: Known sentences that name an owner, normalised and with any name in its place.
OWNED = {
    "bsd-endorse": re.compile(r"(?:neither the names? of .{1,200} may|the names? of .{1,200} may not) be used to endorse or promote products "
                              r"derived from this software without (?:specific )?prior written permission"),
}
_OWNED_BEGINNINGS, _LONGEST_OWNED = ("neither the name", "the name"), 400

#: Licence, and sentences that must follow each other in this order.
RULES = [
    ("MIT", ["mit-notice"]), ("MIT", ["mit-notice-2"]), ("MIT", ["mit-notice-3"]), ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("BSD", ["bsd-notice"]), ("BSD-2-Clause", ["bsd-2-notice"]), ("BSD-3-Clause", ["bsd-3-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-header", "apache-comply"]),
    ("Apache-2.0", ["apache-header", "apache-comply", "apache-basis"]),
    ("GPL-3.0", ["gpl-3-notice"]), ("GPL-3.0", ["gpl-3-notice-2"]), ("GPL-2.0", ["gpl-2-notice"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]), ("GPL-3.0-or-later", ["gpl-3-later", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]), ("GPL-2.0-or-later", ["gpl-2-later", "gpl-warranty"]),
    ("LGPL-3.0-or-later", ["lgpl-3-later"]), ("LGPL-2.1-or-later", ["lgpl-2.1-later"]), ("AGPL-3.0-or-later", ["agpl-3-later"]),
    ("GPL-3.0", ["gpl-3-title"]), ("GPL-2.0", ["gpl-2-title"]), ("LGPL-3.0", ["lgpl-3-title"]), ("LGPL-2.1", ["lgpl-2.1-title"]),
    ("AGPL-3.0", ["agpl-3-title"]), ("Apache-2.0", ["apache-title"]), ("MPL-2.0", ["mpl-2-title"]),
    ("LGPL-3.0", ["lgpl-3-notice"]), ("AGPL-3.0", ["agpl-3-notice"]),
    ("MPL-2.0", ["mpl-2-header"]), ("MPL-2.0", ["mpl-2-header", "mpl-2-copy"]),
    ("CC-BY-4.0", ["cc-by-notice"]), ("CC-BY-4.0", ["cc-by-long"]), ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-long"]), ("CC-BY-NC-4.0", ["cc-by-nc-notice"]), ("CC-BY-NC-4.0", ["cc-by-nc-long"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-notice"]), ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-notice"]),
    ("CC0-1.0", ["cc0-notice"]), ("Unlicense", ["unlicense-grant"]),
]

#: Names that notices use, normalised, by licence.
NAMES = {
    "MIT": ["mit", "expat"], "ISC": ["isc"], "Zlib": ["zlib"], "BSL-1.0": ["boost software", "boost software license 1 0"],
    "BSD-2-Clause": ["bsd 2 clause", "2 clause bsd", "simplified bsd"], "BSD-3-Clause": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"],
    "BSD": ["bsd"], "Apache-2.0": ["apache 2 0", "apache 2", "apache license 2 0", "apache license version 2 0", "apache license v2 0"],
    "MPL-2.0": ["mpl 2 0", "mozilla public license 2 0", "mozilla public license version 2 0", "mozilla public license v 2 0"],
    "EPL-2.0": ["epl 2 0", "eclipse public license 2 0", "eclipse public license v 2 0"],
    "CC0-1.0": ["cc0", "cc0 1 0", "creative commons zero", "cc0 1 0 universal"], "Unlicense": ["unlicense"],
}
for _short, _long, _versions in (("GPL", "general", "2 3"), ("LGPL", "lesser general", "2.1 3"), ("AGPL", "affero general", "3")):
    for _v in _versions.split():
        _said = _v.replace(".", " ")
        NAMES[f"{_short}-{_v}" + ".0" * ("." not in _v)] = [
            f"{name}{mark}{_said}{zero}" for name in (_short.lower(), f"gnu {_short.lower()}", f"gnu {_long} public license")
            for mark in (" ", " v", " version ") for zero in ("", " 0") if zero == "" or "." not in _v]
for _short, _long in (("BY", "attribution"), ("BY-SA", "attribution sharealike"), ("BY-NC", "attribution noncommercial"),
                      ("BY-ND", "attribution noderivatives"), ("BY-NC-SA", "attribution noncommercial sharealike"),
                      ("BY-NC-ND", "attribution noncommercial noderivatives")):
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _said = _v.replace(".", " ")
        NAMES[f"CC-{_short}-{_v}"] = [f"{name} {_said}{kind}" for name in ("cc " + _short.lower().replace("-", " "), f"creative commons {_long}")
                                      for kind in ("", " unported", " international", " generic")]
_NAMED = {name: license_ for license_, names in NAMES.items() for name in names}
#: A notice, normalised: something is licensed under a name, and perhaps where to read more.
NOTICE = re.compile(r"(?:.{1,200} )?(?:licensed|released|distributed|published|available|provided|covered)(?: to you)? (?:under|by) (?:an? |the )?"
                    r"(?:terms (?:and conditions )?of (?:an? |the )?)?(.{3,80}?)(?: licen[sc]e)?(?: see .{1,200}| which .{1,200}| found in .{1,200})?")
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+)((?:[ \t]+(?:OR|AND|WITH)[ \t]+\(?[A-Za-z0-9.+-]+\)?)*)")

#: Every known sentence and notice holds one of these, so texts with none need no further look.
MARKERS = ("licen", "permission", "redistribution", "warranty", "mpl", "public domain", " under ")
#: Longer sentences are known by this share of their groups of so many words.
CHANGED_WORDS, CHANGED_LEAST, CHANGED_SHARE = 5, 15, 0.8

_SENTENCE_END = re.compile(r"(?<=[.!?:;])\s+|\n\s*\n")
_MARKS = re.compile(r"[\W_]+")


def normalised(text: str) -> str:
    """Lower case, with one space for anything between letters and digits."""
    return _MARKS.sub(" ", text.lower()).strip()


_KNOWN = {normalised(text): name for name, text in SENTENCES.items()}


def _groups(words: str) -> set[tuple[str, ...]]:
    split = words.split()
    return set(zip(*(split[i:] for i in range(CHANGED_WORDS))))


_HOLDERS = defaultdict(set)
_SIZES = {}
for _words, _name in _KNOWN.items():
    if _words.count(" ") + 1 >= CHANGED_LEAST:
        _SIZES[_name] = len(_groups(_words))
        for _group in _groups(_words):
            _HOLDERS[_group].add(_name)


def changed_sentence(words: str) -> str | None:
    """The long known sentence that ``words`` are, but for small changes."""
    if words.count(" ") + 1 < CHANGED_LEAST:
        return None
    own = _groups(words)
    shared = Counter(name for group in own for name in _HOLDERS.get(group, ()))
    if not shared:
        return None
    name, n = max(shared.items(), key=lambda x: (x[1] / (len(own) + _SIZES[x[0]] - x[1]), x[0]))
    return name if n >= CHANGED_SHARE * max(_SIZES[name], len(own)) else None


_BEGINNINGS = {known[:m.start()] for known in _KNOWN for m in re.finditer(r" |$", known)}
_RULES = defaultdict(list)
for _license, _names in sorted(RULES, key=lambda x: -len(x[1])):
    _RULES[_names[0]].append((_license, _names))


def _identifier(words: str) -> str | None:
    if words.startswith(_OWNED_BEGINNINGS):
        return next((name for name, pattern in OWNED.items() if pattern.fullmatch(words)), None)
    return _KNOWN.get(words)


def _may_go_on(words: str) -> bool:
    return words in _BEGINNINGS or words.startswith(_OWNED_BEGINNINGS) and len(words) <= _LONGEST_OWNED


def known_sentences(text: str) -> list[tuple[int, int, str]]:
    """First and last sentence of the text, by number, and identifier of each known sentence.

    A known sentence may itself hold marks that end a sentence, as in "v. 2.0", so it may
    take several of the text's.
    """
    lines = [(number, words) for number, sentence in enumerate(_SENTENCE_END.split(text))
             for line in sentence.split("\n") if (words := normalised(line))]
    found, i = [], 0
    while i < len(lines):  # a notice on its own line may have no mark before or after it
        joined, name, end = "", None, i + 1
        for j in range(i, len(lines)):
            if name and lines[j][0] > lines[j - 1][0]:
                break
            joined = f"{joined} {lines[j][1]}".strip()
            if not _may_go_on(joined):
                break
            if known := _identifier(joined):
                name, end = known, j + 1
        if name:
            found.append((lines[i][0], lines[end - 1][0], name))
        i = end
    return found


def _other_sentences(text: str, taken: set[int]) -> list[tuple[int, int, str]]:
    """Notices, and known sentences with small changes, among sentences that aren't in ``taken``.

    These may go on over colons and semicolons, where a text is also cut.
    """
    found, parts, held = [], _SENTENCE_END.split(text), []
    for number, part in enumerate(parts):
        if number in taken:
            held = []
            continue
        held.append((number, part))
        if part.endswith((":", ";")) and len(held) < 4:
            continue
        for start in range(len(held)):
            words = normalised(" ".join(x for _, x in held[start:]))
            if name := changed_sentence(words):
                found.append((held[start][0], number, name))
                break
        else:
            for line in {words: None for x in (part, *part.split("\n")) if len(words := normalised(x)) <= 600}:
                notice = NOTICE.fullmatch(line) if "under" in line or " by " in line else None
                license_ = notice and (_NAMED.get(notice[1]) or _NAMED.get(notice[1].removesuffix(" license")))
                if license_:
                    found.append((number, number, f"notice:{license_}"))
                    break
        held = []
    return found


def _met(sentences: list[tuple[int, int, str]], i: int, names: list[str]) -> int | None:
    """Where the rule that begins at ``i`` ends: its sentences follow in order before the first comes again."""
    wanted = 1
    for j in range(i + 1, len(sentences) + 1):
        if wanted == len(names):
            return j - 1
        if j == len(sentences) or sentences[j][2] == names[0]:
            return None
        wanted += sentences[j][2] == names[wanted]
    return None


def licenses(text: str | None) -> list[tuple[str, str, int, int]]:
    """Licence, its sentences' identifiers, first and last sentence of each rule met, the longest first where several begin together."""
    if not text or not any(x in text.lower() for x in MARKERS):
        return []
    sentences, found, i = known_sentences(text), [], 0
    taken = {n for first, last, _ in sentences for n in range(first, last + 1)}
    sentences = sorted(sentences + _other_sentences(text, taken))
    while i < len(sentences):
        if sentences[i][2].startswith("notice:"):
            found.append((sentences[i][2].removeprefix("notice:"), "notice", *sentences[i][:2]))
        for license_, names in _RULES.get(sentences[i][2], ()):
            if (last := _met(sentences, i, names)) is not None:
                found.append((license_, " ".join(names), sentences[i][0], sentences[last][1]))
                i = last
                break
        i += 1
    for tag in _SPDX.finditer(text):
        number = len(_SENTENCE_END.findall(text, 0, tag.start()))
        found += [(x, "spdx", number, number) for x in re.findall(r"[A-Za-z0-9.+-]+", tag[1] + re.sub(r"WITH\s+\S+|OR|AND", " ", tag[2]))]
    return found


def _scan(batches):
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("rule", pa.string()),
                        ("first_sentence", pa.int64()), ("last_sentence", pa.int64())])
    for batch in batches:
        rows = [(doc_id, *found) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                for found in licenses(text.as_py())]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row for each licence found in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``license`` (SPDX identifier), ``rule`` (the sentences found, ``notice`` or ``spdx``),
    ``first_sentence`` and ``last_sentence``, numbered from 0 in the document. A document
    may have several licences or none; null and empty texts have none; repeated rows are
    each reported, a null ``doc_id`` as null; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _scan, "doc_id long, license string, rule string, first_sentence long, last_sentence long")
