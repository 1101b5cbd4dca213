"""Text expressions built from Spark's regex and string functions.

All patterns are Java regexes evaluated inside the JVM, so every tokenizer here
keeps whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters, digits and underscore. Spark's own
# \w is ASCII-only, so the classes are spelt out to keep "café" whole. The
# possessive "++" never backtracks into a run, which scans long texts faster
# and matches exactly the same runs.
WORD = r"[\p{L}\p{N}_]++"

# Stream tokens: words that may hold apostrophes, or one of . , ! ? ; alone.
WORD_OR_PUNCT = r"[\p{L}\p{N}_']++|[.,!?;]"

# Content-word candidates: letter/digit runs joined across one inner hyphen or
# apostrophe ("well-made", "didn't").
CANDIDATE_WORD = r"[\p{L}\p{N}]+(?:['-][\p{L}\p{N}]+)*"

# Clitic endings removed from a content word: n't 's 're 've 'll 'd 'm.
CLITIC_SUFFIX = r"(?i:n't|'s|'re|'ve|'ll|'d|'m)$"

# A run of characters that are not white space.
NON_SPACE_RUN = r"\S+"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Characters deleted before shell-style word counting.
SHELL_DELETED = '.,:?"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str, lower: bool = True) -> Column:
    """Turn every run of non-word characters into one space and trim the ends."""
    out = F.trim(F.regexp_replace(_col(c), r"[^\p{L}\p{N}_]+", " "))
    return F.lower(out) if lower else out


def length_in_words(c: Column | str) -> Column:
    """Review length: number of words, at least 1; NULL text stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.greatest(F.lit(1).cast("bigint"), F.regexp_count(c, F.lit(WORD)).cast("bigint")))


def word_tokens(c: Column | str) -> Column:
    """Lower-cased WORD runs as an array ("didn't" gives didn, t)."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD), 0)


def stream_tokens(c: Column | str) -> Column:
    """Words with apostrophes and single punctuation marks, case kept."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_OR_PUNCT), 0)


def candidate_words(c: Column | str) -> Column:
    """Hyphen- and apostrophe-joined letter/digit runs, case kept."""
    return F.regexp_extract_all(_col(c), F.lit(CANDIDATE_WORD), 0)


def content_word(token: Column | str) -> Column:
    """Strip one clitic ending in any case, then lower-case the word; NULL unless all letters.

    Letters are judged as written, since lower-casing may add a mark that is none ('İ' becomes i and U+0307).
    """
    w = F.regexp_replace(_col(token), CLITIC_SUFFIX, "")
    return F.when(w.rlike(r"^\p{L}+$"), F.lower(w))


def non_space_runs(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, as an array."""
    return F.regexp_extract_all(_col(c), F.lit(NON_SPACE_RUN), 0)


def ascii_lower(c: Column | str) -> Column:
    """Map A-Z to a-z and leave every other character alone."""
    return F.translate(_col(c), ASCII_UPPER, ASCII_LOWER)


def delete_chars(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def space_tokens(c: Column | str) -> Column:
    """Pieces between single spaces (empty pieces included; filter them after exploding)."""
    return F.split(_col(c), " ", -1)


def shell_words(c: Column | str, separators: str = " ") -> Column:
    """Delete . , : ? and ", lower-case ASCII letters, then split at each separator.

    ``separators`` is a Java regex character-class body, e.g. " " or r" \\n\\r".
    Empty pieces stay in the array; drop them after exploding.
    """
    cleaned = ascii_lower(delete_chars(c, SHELL_DELETED))
    return F.split(cleaned, "[" + separators + "]", -1)


def line_pieces(c: Column | str) -> Column:
    """Split text at line feeds, dropping the empty piece after a final line feed.

    ``\\z`` anchors at the very end; Java's ``$`` would also match before a
    final line feed and so eat a blank last line.
    """
    c = _col(c)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(c, r"\n\z", ""), "\n", -1)
    )


def count_occurrences(c: Column | str, term: str) -> Column:
    """Non-overlapping occurrences of a literal term, scanning left to right."""
    c = _col(c)
    return ((F.length(c) - F.length(F.replace(c, F.lit(term), F.lit("")))) / F.lit(len(term))).cast("bigint")


def squeeze_chars(c: Column | str, chars: str) -> Column:
    """Collapse each run of a repeated character from ``chars`` into one (like ``tr -s``)."""
    cls = "".join("\\" + ch if ch in "\\^-[]" else ch for ch in chars)
    return F.regexp_replace(_col(c), "([" + cls + "])\\1+", "$1")


def map_chars(c: Column | str, src: str, dst: str, squeeze: bool = False) -> Column:
    """Map each character of ``src`` to the one at the same place in ``dst``; optionally squeeze repeats of ``dst``."""
    out = F.translate(_col(c), src, dst)
    return squeeze_chars(out, dst) if squeeze else out
