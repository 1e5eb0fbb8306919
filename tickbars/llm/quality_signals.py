"""Measures of a text that tell junk from prose, as built-in expressions on the whole text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tickbars.llm.documents import WORD_PATTERN

# The characters of markup, tables and code that count as symbols.
_SYMBOLS = "[#*$%&|<>]"
# Most of any prose. It is taken out in long runs, so that only the rest is searched by class.
_LOWERCASE_OR_SPACE_PATTERN = r"[a-z\x20\x09-\x0D]+"
_WINDOW_WORDS = 8


def compute_text_metrics(text: Column) -> Column:
    """A struct of counts, all 0 for an empty text. Words lie between ASCII white space.

    - ``n_words``, and ``word_chars``, the characters in them;
    - ``n_symbols``, ``n_capitals`` and ``n_letters`` among those characters;
    - ``n_lines`` with a word, and ``n_dup_lines`` among them that equal an earlier one;
    - ``n_repeat_words``, in 8-word windows that occur more than once, compared by a 64-bit hash;
    - ``n_doubled_words``, which equal the word before them.
    """
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    all_others = regexp_replace(text, _LOWERCASE_OR_SPACE_PATTERN, "")

    def measures(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        others = parts["others"]
        word_chars = length(array_join(words, ""))
        doubled = F.filter(words, lambda word, place: word == get(words, place - 1))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": _count_matching_chars(others, _SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _let(
                _window_hashes(words), _count_words_in_repeated_windows
            ),
            "n_lines": size(lines),
            "n_capitals": _count_matching_chars(others, r"\p{Lu}"),
            "n_letters": word_chars - _count_matching_chars(others, r"[^\p{L}\p{M}]"),
            "n_doubled_words": size(doubled),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parts = struct(
        all_words.alias("words"), all_lines.alias("lines"), all_others.alias("others")
    )
    return _let(parts, measures)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, also inside its lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_matching_chars(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}+", ""))


def _window_hashes(windows: Column, width: int = 1) -> Column:
    """Hashes of all windows of ``_WINDOW_WORDS``, from the words by doubling the width.

    The windows that run over the end of the text are cut off last.
    """
    if width == _WINDOW_WORDS:
        return F.slice(windows, 1, greatest(size(windows) - (width - 1), lit(0)))
    following = F.slice(windows, 1 + width, size(windows))
    doubled = zip_with(
        windows, following, lambda first, second: xxhash64(first, second)
    )
    return _let(doubled, lambda wider: _window_hashes(wider, 2 * width))


def _count_words_in_repeated_windows(windows: Column) -> Column:
    def repeated_starts(by_hash: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before = get(by_hash, place - 1)
            after = get(by_hash, place + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return sort_array(F.filter(by_hash, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def until_next(start: Column, place: Column) -> Column:
            return least(get(starts, place + 1) - start, lit(_WINDOW_WORDS))

        return aggregate(
            transform(starts, until_next), lit(0), lambda total, n: total + n
        )

    placed = transform(
        windows, lambda one, at: struct(one.alias("hash"), at.alias("start"))
    )
    all_differ = size(array_distinct(windows)) == size(windows)
    all_starts = _let(sort_array(placed), repeated_starts)
    return when(all_differ, 0).otherwise(_let(all_starts, covered))
