"""Document quality by rules on lines, in built-in Spark functions only.

Lines are judged first: those that look like navigation, boilerplate or marks instead
of sentences are removed. A document that loses too much of its text that way is
rejected, as is one with too few words or too many repeated ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelens.llm.shared import unused

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: A document must keep this share of its characters.
LEAST_KEPT_PERCENT = 50

#: Phrases of page furniture, in lower case; a short line that holds one is boilerplate.
BOILERPLATE = [
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy", "enable javascript",
    "log in to", "lorem ipsum", "privacy policy", "read more", "share this", "sign up for", "skip to content",
    "subscribe to our", "terms of service", "terms of use", "use of cookies",
]
BOILERPLATE_WORDS = 25

#: A sentence ends here: a closing mark, then quotes or brackets at most.
SENTENCE_END = r"[.!?:;…。！？][\"'”’»)\]]*" + SPACE + "*$"
#: Marks between links or menu items. A line is navigation with three, and one for each 40 characters, or more.
SEPARATOR = r"[|>»•·]"
#: A word that ends in symbols or in several marks.
MARKED_WORD = r"(?:[#*$%&|<>]|[!?]{2})(?=" + SPACE + "|$)"
#: A line without a sentence end is kept from this many words on.
LONG_LINE_WORDS = 8

ADDED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept_text", "kept_chars", "kept"]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""
    n_words = F.size(_words(line))
    marked = F.regexp_count(line, F.lit(MARKED_WORD))
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    navigation = (separators >= 3) & (40 * separators >= F.length(line))
    sentence = line.rlike(SENTENCE_END) | (n_words >= LONG_LINE_WORDS)
    furniture = (n_words <= BOILERPLATE_WORDS) & reduce(Column.__or__, (F.contains(F.lower(line), F.lit(x)) for x in BOILERPLATE))
    return sentence & (4 * marked <= n_words) & ~navigation & ~furniture


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window found twice or more in the array."""
    size = REPEAT_WINDOW
    windows = F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, size))))

    def covered(sorted_windows: Column) -> Column:
        near = lambda x, j: F.get(sorted_windows, j)["hash"].eqNullSafe(x["hash"])
        twice = F.filter(sorted_windows, lambda x, j: near(x, j - 1) | near(x, j + 1))
        places = F.array_sort(F.transform(twice, lambda x: x["place"]))
        start = F.struct(F.lit(-size).alias("before"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda done, place: F.struct(
            place.alias("before"), (done["n"] + F.least(F.lit(size), place - done["before"])).alias("n")), lambda done: done["n"])

    def count(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(pairs, covered)).otherwise(0)

    return F.coalesce(_let(windows, count), F.lit(0))


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def clean_lines(docs: DataFrame) -> DataFrame:
    """Adds to every row of ``docs`` the figures of its ``text``, the text without failed
    lines, and the verdict.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one), ``n_repeat_words`` (words in 5-word windows found twice or more),
    ``base_failed``, ``kept_text``, ``kept_chars`` and ``kept``. A null text has no words
    and is rejected like an empty one; its ``kept_text`` is empty. Lines without a word are
    dropped. Rows are judged one by one, so repeated rows and any other columns stay; a
    column with the name of an added one is replaced.
    """
    words, lines, kept_lines, all_chars, added = (unused(x, docs) for x in ("_words", "_lines", "_kept", "_chars", "_added"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    with_words = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    chars = lambda x: F.length(F.array_join(x, ""))
    out = docs.withColumns({words: _words(text), lines: with_words})
    out = out.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": chars(words).cast("long"),
        "n_symbols": (F.octet_length(text) - F.octet_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": _repeated_words(F.col(words)).cast("long"),
        kept_lines: F.filter(lines, good_line),
    })
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    out = out.withColumns({"base_failed": failed, "kept_text": F.array_join(kept_lines, "\n"),
                           "kept_chars": chars(kept_lines).cast("long"), all_chars: chars(lines)})
    kept = ~F.col("base_failed") & (100 * F.col("kept_chars") >= LEAST_KEPT_PERCENT * F.col(all_chars))
    # A filter on a plain column would be moved below and compute everything anew; it can't pass explode.
    figures = F.explode(F.array(F.struct(*ADDED[:-1], kept.alias("kept")))).alias(added)
    return out.select(*(x for x in docs.columns if x.lower() not in ADDED), figures).select("*", f"{added}.*").drop(added)
