"""Text expressions: lengths, trimming, marker removal and tokenising.

Everything here builds JVM-side Column expressions, so the work stays inside
whole-stage code generation; nothing is evaluated in Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The literal shop marker that product titles carry and indexing removes.
SHOP_MARKER = "【自营好店】"

# Terms are maximal runs of Unicode letters and digits (categories L and N).
TERM_PATTERN = r"[\p{L}\p{N}]+"

# Characters U+0000 to U+0020: what a Java-style trim removes at both ends.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, so a character above U+FFFF counts 2.

    Spark's ``length`` counts code points; encoding to UTF-16BE and halving
    the byte count gives the unit count the scoring formula is defined on.
    """
    return F.shiftright(F.octet_length(F.encode(_col(c), "UTF-16BE")), 1).cast("long")


def java_trim(c: Column | str) -> Column:
    """Remove every character up to U+0020 (spaces, tabs, CR, LF, controls)
    from both ends, leaving inner characters and other white space alone."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def strip_marker(c: Column | str, marker: str = SHOP_MARKER) -> Column:
    """Remove every occurrence of a literal marker; no trimming, NULL stays."""
    return F.replace(_col(c), F.lit(marker), F.lit(""))


def regex_terms(c: Column | str) -> Column:
    """Lower-case the text and return its letter/digit runs as an array.

    NULL text gives NULL; text without terms gives an empty array.
    """
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TERM_PATTERN), 0)


def _quote(s: str) -> str:
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def dictionary_pattern(words: Iterable[str]) -> str:
    """Java regex that, applied with ``regexp_extract_all`` to lower-cased
    text, cuts every run of letters and digits left to right into the
    shortest dictionary word starting at each position, or one code point
    when none starts there; other characters are skipped.

    Only words made of letters and digits can lie inside a run, so others
    are left out, and no word can reach across a separator. The words are
    laid out as a trie whose "word ends here" branch is tried before any
    longer continuation, so the first match found at a position is the
    shortest word, and matching costs the word length rather than the
    dictionary size.
    """
    trie: dict = {}
    end = object()
    for w in words:
        if not w or not w.isalnum():
            continue
        node = trie
        for ch in w:
            node = node.setdefault(ch, {})
        node[end] = True

    def emit(node: dict) -> str:
        parts = [""] if end in node else []
        for ch in sorted(k for k in node if k is not end):
            parts.append(_quote(ch) + emit(node[ch]))
        if len(parts) == 1:
            return parts[0]
        return "(?:" + "|".join(parts) + ")"

    one = r"[\p{L}\p{N}]"
    if not trie:
        return one
    return "(?:" + emit(trie) + "|" + one + ")"


def dictionary_terms(c: Column | str, pattern: str) -> Column:
    """Dictionary words of the lower-cased text in order, with a pattern from
    :func:`dictionary_pattern`; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(pattern), 0)
