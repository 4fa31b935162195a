"""Personal data in text: patterns, and a skip-chain random field for what they miss.

Patterns find well-formed e-mail addresses, IP addresses, card and phone numbers. People
repeat such data in forms that no pattern takes, say a phone number without its prefix.
So the words of a document that hold digits or an at sign form a random field: neighbours
are tied, and so are distant words with the same characters, and those of the same number
however it is divided and with or without its country prefix, each to the one before. The
words that patterns found are given; loopy message passing carries their labels to the
others. The weights are learnt from words whose labels the patterns give; only equal
numbers have a fixed one, as they are the same data.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
#: Labelled words that the weights are learnt from.
TRAINING_WORDS = 20_000
#: A word is added when its label is at least this likely.
LEAST_BELIEF = 0.9
ROUNDS = 10
#: Weight of equal labels for equal numbers.
SAME_NUMBER = 12.0

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]++")
_TELLING = re.compile(r"[0-9@]")
#: Digits of numbers that are compared, and of those that may have a country prefix or a leading zero.
NUMBER_DIGITS, PREFIXED_DIGITS = range(7, 20), range(9, 16)
_OUTER_MARKS = ".,;:!?\"'*#$%&|<>"

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, start = [], 0
    while (at := text.find("@", start)) >= 0:
        before = text[start:at]
        local, domain = len(before) - len(before.rstrip(_LOCAL_PART)), _DOMAIN.match(text, at + 1)
        if local and domain:
            found.append(("email", at - local, domain.end()))
        start = domain.end() if local and domain else at + 1
    return found


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def patterns(text: str) -> list[Span]:
    """Kind, start and end of well-formed personal data, by kind and start."""
    found = _emails(text)
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_octet, m[0].split(".")))]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(x := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(x)]
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


class Field:
    """Words with digits or at signs of one document, their labels by pattern, and ties."""

    def __init__(self, text: str, base: list[Span]):
        self.spans, self.labels = [], []
        keys, numbers = [], []
        marks = sorted((start, end, KINDS.index(kind) + 1) for kind, start, end in base)
        i = 0
        for m in _WORD.finditer(text):
            word = m[0].strip(_OUTER_MARKS)
            if not _TELLING.search(word):
                continue
            start = m.start() + m[0].index(word)
            while i < len(marks) and marks[i][1] <= start:
                i += 1
            self.labels.append(marks[i][2] if i < len(marks) and marks[i][0] < start + len(word) else 0)
            self.spans.append((start, start + len(word)))
            digits = _NOT_DIGIT.sub("", word)
            keys.append(word.lower() if "@" in word else digits if len(digits) > 2 else None)
            numbers.append("" if "@" in word else digits)
        n = len(keys)
        near = [i for i in range(n - 1) if self.spans[i + 1][0] - self.spans[i][1] <= 2]
        self.chain = np.array([(i, i + 1) for i in near], np.int64).reshape(-1, 2)
        last, skips = {}, []
        for i, key in enumerate(keys):
            if key is not None:
                if key in last:
                    skips.append((last[key], i))
                last[key] = i
        self.skips = np.array(skips, np.int64).reshape(-1, 2)
        ties = self._repeats(numbers, self.labels, set(near))
        self.known = list(self.labels)  # with those of equal numbers
        for a, b in ties + ties[::-1]:
            self.known[a], self.known[b] = self.known[a] or self.known[b], self.known[b] or self.known[a]
        # Among numbers that no pattern found, a fixed tie would only count the same doubt twice.
        self.repeats = np.array([x for x in ties if self.known[x[0]]], np.int64).reshape(-1, 2)
        self.features = np.array([self._features(text[a:b]) for a, b in self.spans], np.float64).reshape(n, N_FEATURES)

    @staticmethod
    def _repeats(digits: list[str], labels: list[int], near: set[int]) -> list[tuple[int, int]]:
        """Ties between the words of equal numbers; neighbouring words may make up one.

        Each number is tied to the one before, or to one before that a pattern found.
        """
        last: dict[str, tuple[int, int]] = {}
        ties = []
        for end in range(len(digits)):
            number, start, forms, best = "", end, {}, ("", 0, 0, 0)
            while digits[start] and len(number := digits[start] + number) in range(NUMBER_DIGITS.stop):
                if len(number) in NUMBER_DIGITS:
                    prefix = min(3, len(number) - 8, len(digits[start]) - 1) if len(number) in PREFIXED_DIGITS else 0
                    for form in (number[i:] for i in range(prefix + 1)):
                        forms.setdefault(form, (start, end))
                        if len(form) > len(best[0]) and form in last and last[form][1] < start:
                            best = form, start, *last[form]
                if start - 1 not in near:
                    break
                start -= 1
            form, start, a, b = best
            if form:
                ties += [(b - i, end - i) for i in range(min(b - a, end - start) + 1)]
                # Where one has more words, the others need a tie only if no pattern found them.
                ties += [(i, start) for i in range(a, b - end + start) if not labels[i]]
                ties += [(a, i) for i in range(start, end - b + a) if not labels[i]]
            last |= {x: place for x, place in forms.items() if labels[end] or x not in last or not labels[last[x][1]]}
        return ties

    @staticmethod
    def _features(word: str) -> list[float]:
        digits = len(_NOT_DIGIT.sub("", word))
        letters = sum(map(str.isalpha, word))
        return [1, "@" in word, word[0] == "+", "-" in word, "(" in word or ")" in word, word.count(".") == 3, letters > 0,
                digits == len(word), digits < 3, 3 <= digits <= 4, 5 <= digits <= 7, 8 <= digits <= 15, digits > 15]

    def neighbours(self) -> np.ndarray:
        """How many neighbours of each word have each label: along the chain, then across skips."""
        labels, counts = np.array(self.labels, np.int64), np.zeros((2, len(self.labels), N_LABELS))
        for k, ties in enumerate((self.chain, self.skips)):
            np.add.at(counts[k], (ties[:, 0], labels[ties[:, 1]]), 1)
            np.add.at(counts[k], (ties[:, 1], labels[ties[:, 0]]), 1)
        return np.hstack(counts)


N_FEATURES, N_LABELS = 13, len(KINDS) + 1


def learn(rows: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 1.0, decay: float = 1e-3) -> np.ndarray:
    """Weights by pseudo-likelihood: each word's label given its features and its neighbours' labels."""
    weights = np.zeros((N_FEATURES + 2 * N_LABELS, N_LABELS))
    if not len(rows):
        return weights
    wanted = np.eye(N_LABELS)[labels]
    for _ in range(steps):
        scores = rows @ weights
        beliefs = np.exp(scores - scores.max(1, keepdims=True))
        beliefs /= beliefs.sum(1, keepdims=True)
        weights += rate * (rows.T @ (wanted - beliefs) / len(rows) - decay * weights)
    for i in (N_FEATURES, N_FEATURES + N_LABELS):  # a tie has no direction
        weights[i:i + N_LABELS] = (weights[i:i + N_LABELS] + weights[i:i + N_LABELS].T) / 2
    return weights


def beliefs(field: Field, weights: np.ndarray) -> np.ndarray:
    """How likely each label is for each word, by loopy message passing."""
    given = np.array(field.labels, np.int64)
    own = field.features @ weights[:N_FEATURES]
    own = np.where((given > 0)[:, None], np.where(np.eye(N_LABELS)[given] > 0, 0.0, -50.0), own)
    ties = np.vstack([field.chain, field.skips, field.repeats])
    start, end = np.r_[ties[:, 0], ties[:, 1]], np.r_[ties[:, 1], ties[:, 0]]
    back = np.roll(np.arange(len(start)), len(ties))
    chain, skip = (weights[i:i + N_LABELS] for i in (N_FEATURES, N_FEATURES + N_LABELS))
    kinds = ((chain, field.chain), (skip, field.skips), (SAME_NUMBER * np.eye(N_LABELS), field.repeats))
    pull = np.concatenate([np.repeat(x[None], len(y), 0) for x, y in kinds] * 2)
    sent = np.zeros((len(start), N_LABELS))
    for _ in range(ROUNDS):
        total = own.copy()
        np.add.at(total, end, sent)
        new = np.logaddexp.reduce((total[start] - sent[back])[:, :, None] + pull, axis=1)
        sent = (sent + new - new.max(1, keepdims=True)) / 2
    total = own.copy()
    np.add.at(total, end, sent)
    out = np.exp(total - total.max(1, keepdims=True))
    return out / out.sum(1, keepdims=True)


def personal_data(text: str | None, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Spans by pattern, and all spans with those that the field adds.

    The field judges every word with digits or an at sign that no pattern found.
    """
    base = patterns(text or "")
    field = Field(text or "", base)
    if 0 not in field.labels:
        return base, base
    likely = beliefs(field, weights)
    label = likely.argmax(1)
    label[(likely.max(1) < LEAST_BELIEF) | (np.array(field.labels) > 0)] = 0
    added: list[Span] = []
    for i in np.flatnonzero(label).tolist():
        kind, (start, end) = KINDS[label[i] - 1], field.spans[i]
        if added and i and label[i - 1] == label[i] and start - field.spans[i - 1][1] <= 2:
            start = added.pop()[1]
        added.append((kind, start, end))
    return base, sorted(base + added, key=lambda x: (KINDS.index(x[0]), *x[1:]))


def examples(text: str) -> tuple[np.ndarray, list[int]]:
    """Rows and labels that the weights are learnt from, one for each word of a text.

    Words of a number that a pattern found elsewhere in the text have its label.
    """
    field = Field(text, patterns(text))
    field.labels = field.known
    return np.hstack([field.features, field.neighbours()]), field.known


def train(docs: DataFrame, words: int = TRAINING_WORDS) -> np.ndarray:
    """Learns the weights from the first ``words`` words of ``docs`` that hold digits or at
    signs."""
    def learnt_from(batches):
        for batch in batches:
            rows, labels = [], []
            for text in batch.column(0):
                own = examples(text.as_py())
                rows += own[0].tolist()
                labels += own[1]
            if rows:
                yield pa.RecordBatch.from_pydict({"row": pa.array(rows, pa.list_(pa.float64())), "label": pa.array(labels, pa.int64())})

    texts = docs.select(F.col("text").cast("string").alias("text")).where("text is not null")
    found = texts.mapInArrow(learnt_from, "row array<double>, label long").limit(words).collect()
    return learn(np.array([x.row for x in found]).reshape(len(found), N_FEATURES + 2 * N_LABELS), np.array([x.label for x in found], np.int64))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span, or spans that overlap, replaced by its kind in brackets."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds ``base_spans``, ``spans`` (arrays of ``kind``, ``start``, ``end`` in code
    points) and ``masked_text`` to ``doc_id`` of every row of ``docs``.

    ``base_spans`` are what the patterns find; ``spans`` has the words that the field adds as
    well. A null or empty text has no spans, and its ``masked_text`` is null or empty.
    Repeated rows are kept, a null ``doc_id`` stays null, other columns are ignored.
    """
    weights = docs.sparkSession.sparkContext.broadcast(train(docs))  # a small matrix
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches):
        for batch in batches:
            base, spans, texts = [], [], []
            for text in batch.column(1):
                text = text.as_py()
                own, every = personal_data(text, weights.value)
                for out, found in ((base, own), (spans, every)):
                    out.append([dict(zip(("kind", "start", "end"), x)) for x in found])
                texts.append(masked(text, every) if every else text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, span), pa.array(spans, span), pa.array(texts, pa.string())],
                                             ["doc_id", "base_spans", "spans", "masked_text"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = "array<struct<kind: string, start: long, end: long>>"
    return rows.mapInArrow(find, f"doc_id long, base_spans {kind}, spans {kind}, masked_text string")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, say ``[EMAIL]``.

    All rows and columns stay; null and empty texts too.
    """
    weights = docs.sparkSession.sparkContext.broadcast(train(docs))  # a small matrix
    place = docs.columns.index("text")

    def mask(batches):
        for batch in batches:
            texts = [None if x is None else masked(x, personal_data(x, weights.value)[1]) for x in batch.column(place).to_pylist()]
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(mask, docs.schema)


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
