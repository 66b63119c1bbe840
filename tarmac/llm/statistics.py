"""Statistics of a text as one struct column, made of Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.llm.frames import let, whole, words

WINDOW = 8

#: Shares and means that quality models learn from, in this order.
FEATURES = (
    "n_words",
    "word_length",
    "symbol_share",
    "upper_share",
    "digit_share",
    "mark_share",
    "distinct_share",
    "repeat_share",
    "dup_line_share",
    "words_per_line",
)


def _covered(hashes: Column) -> Column:
    """Words inside windows whose hash occurs twice or more; ``hashes`` has one per window start.

    Sorting plain longs is many times faster than sorting structs, so each hash gives up its
    lowest bits to the window's position; neighbours then compare by their whole hashes.
    """
    low = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(hashes) + 1.0))).cast("long") - 1

    def repeated(positions: Column) -> Column:
        whole_hash = lambda k: F.get(hashes, F.get(positions, k))
        return F.sort_array(F.filter(positions, lambda i, k: (F.get(hashes, i) == whole_hash(k + 1)) | (F.get(hashes, i) == F.when(k > 0, whole_hash(k - 1))) ))

    def by_hash(mask: Column) -> Column:
        packed = F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")))
        return F.transform(F.sort_array(packed), lambda p: p.bitwiseAND(mask).cast("int"))

    def total(starts: Column) -> Column:
        added = F.transform(starts, lambda i, k: F.least(F.coalesce(F.get(starts, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(added, F.lit(0), lambda n, more: n + more)

    return let(let(let(low, by_hash), repeated), total)


def repeated_words(word_hashes: Column) -> Column:
    """Words that lie in a window of eight words found twice or more, first ones included."""

    def pairs(h: Column, step: int) -> Column:
        return F.transform(F.slice(h, 1, F.size(h) - step), lambda first, i: F.xxhash64(first, F.get(h, i + step)))

    def count(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(0)

    windows = let(let(pairs(word_hashes, 1), lambda h: pairs(h, 2)), lambda h: pairs(h, 4))
    return F.when(F.size(word_hashes) > WINDOW, let(windows, count)).otherwise(0)


def _kept_length(text: Column, others: str) -> Column:
    return F.length(F.regexp_replace(text, others, ""))


def text_statistics(text: Column) -> Column:
    """Counts of a whole text as a struct; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``# * $ % & | < >``),
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (see
    `repeated_words`), ``n_upper``, ``n_digits``, ``n_marks`` (``! ? . , ; :``), ``n_distinct``
    (different words) and ``n_lines`` (lines with a word), all long.
    """

    def counts(t: Column, w: Column, hashed: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(w),
            "word_chars": F.length(F.array_join(w, "")),
            "n_symbols": _kept_length(t, "[^#*$%&|<>]+"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(hashed),
            "n_upper": _kept_length(t, "[^A-Z]+"),
            "n_digits": _kept_length(t, "[^0-9]+"),
            "n_marks": _kept_length(t, "[^!?.,;:]+"),
            "n_distinct": F.size(F.array_distinct(hashed)),
            "n_lines": F.size(lines),
        }
        return F.struct(*[v.cast("long").alias(k) for k, v in named.items()])

    lines = lambda t: F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = lambda w: F.transform(w, lambda x: F.xxhash64(x))
    return let(whole(text), lambda t: let(words(t), lambda w: let(hashes(w), lambda h: let(lines(t), lambda ls: counts(t, w, h, ls)))))


def features(stats: Column) -> Column:
    """The statistics as an array of doubles in the order of `FEATURES`; shares of nothing are 0."""

    def shares(s: Column) -> Column:
        share = lambda part, total: F.coalesce(F.try_divide(s[part].cast("double"), s[total].cast("double")), F.lit(0.0))
        return F.array(
            s["n_words"].cast("double"),
            share("word_chars", "n_words"),
            share("n_symbols", "word_chars"),
            share("n_upper", "word_chars"),
            share("n_digits", "word_chars"),
            share("n_marks", "word_chars"),
            share("n_distinct", "n_words"),
            share("n_repeat_words", "n_words"),
            share("n_dup_lines", "n_lines"),
            share("n_words", "n_lines"),
        )

    return let(stats, shares)
