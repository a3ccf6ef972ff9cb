"""Text rules as Spark SQL expressions, shared by DataFrame transforms and SQL table functions.

All work is per row with built-in string, regex and higher-order array
functions, so it runs inside the JVM, needs no shuffle and is valid on
streaming DataFrames. Offsets are Unicode code points, as Spark's string
functions count them.

Rules:
- A body's CR and LF characters each become one space (offsets keep).
- A sentence ends right after '.', '!' or '?' followed by a space, unless the
  mark follows an upper-case letter that itself follows a non-letter or the
  body start ('U.S.' does not split, 'NASA.' does). That space belongs to no
  sentence.
- An entity candidate is an optional '#', a token, then up to three more
  tokens each after one space; a token is an upper-case letter, then letters
  or digits, then up to three groups of '.' or '-' plus letters or digits.
  All repeats are bounded, so runs of thousands of capitalised words cannot
  overflow the regex engine's stack.
- Sentence polarity is the mean of lexicon values (thousandths) of the
  sentence's lower-cased letter runs, a value counting -0.5 times when the
  token before it is a negator; 0.0 when no token is in the lexicon.
"""

from __future__ import annotations

import re
from itertools import groupby
from os.path import commonprefix

# Boundary between sentences: the space after a closing mark, except after an
# initial such as the second '.' of 'U.S.'.
SENTENCE_BOUNDARY = r"(?<=[.!?])(?<!(?<!\p{L})\p{Lu}[.!?]) "
ENTITY_TOKEN = r"\p{Lu}[\p{L}\p{N}]*(?:[.-][\p{L}\p{N}]+){0,3}"
ENTITY_CANDIDATE = "#?" + ENTITY_TOKEN + "(?: " + ENTITY_TOKEN + "){0,3}"
WORD = r"\p{L}+"
ALPHA_ONLY = r"^\p{L}+\z"
EDGE_WHITESPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
# Characters removed before the alphabetic test.
ALPHA_TEST_IGNORED = ".- #"


def lit(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_body(body: str) -> str:
    return f"translate({body}, '\\r\\n', '  ')"


def sentence_parts(clean: str) -> str:
    """Array of sentence texts of a cleaned body, blank ones included."""
    return f"split({clean}, {lit(SENTENCE_BOUNDARY)}, -1)"


# Lengths are added up in blocks of so many.
OFFSET_BLOCK = 64


def _running(lengths: str, start: str) -> str:
    """``start``, then with each length added but the last; every step copies what there is."""
    return (f"aggregate({lengths}, named_struct('pos', {start}, 'starts', cast(array() as array<int>)), "
            f"(acc, n) -> named_struct('pos', acc.pos + n, 'starts', concat(acc.starts, array(acc.pos))), "
            f"acc -> acc.starts)")


def starts_of(lengths: str) -> str:
    """Start offsets of consecutive pieces with the given lengths (array<int>).

    First each block of pieces gets its start, then each piece within its block, so that a text of
    many thousand pieces takes time in proportion to their number.
    """
    size = OFFSET_BLOCK
    blocks = (f"transform(sequence(0, (size(l) + {size - 1}) div {size}), "
              f"b -> slice(l, cast(b * {size} + 1 AS int), {size}))")
    totals = "transform(bs, b -> aggregate(b, 0, (a, n) -> a + n))"
    inner = (f"transform(array({blocks}), bs -> flatten(zip_with(bs, {_running(totals, '0')}, "
             f"(b, s) -> {_running('b', 's')})))[0]")
    return f"transform(array({lengths}), l -> {inner})[0]"


def part_starts(parts: str, separator_len: int = 1) -> str:
    """Start offsets of consecutive parts joined by a separator of ``separator_len`` characters."""
    return starts_of(f"transform({parts}, p -> length(p) + {separator_len})")


def match_starts(text: str, pattern: str) -> str:
    """Start offsets of the successive non-overlapping matches of ``pattern`` in ``text``.

    The gaps between matches come from splitting on the same pattern, so the
    offset of match k is the length of everything before it.
    """
    p = lit(pattern)
    return (
        f"aggregate(zip_with(split({text}, {p}, -1), regexp_extract_all({text}, {p}, 0), "
        f"(g, m) -> named_struct('g', length(g), 'm', length(m))), "
        f"named_struct('pos', 0, 'starts', cast(array() as array<int>)), "
        f"(acc, x) -> if(x.m IS NULL, acc, named_struct('pos', acc.pos + x.g + x.m, "
        f"'starts', concat(acc.starts, array(acc.pos + x.g)))), acc -> acc.starts)"
    )


def matches_with_starts(text: str, pattern: str) -> str:
    """Array of struct(start, text) for the non-overlapping matches of ``pattern``."""
    p = lit(pattern)
    return (f"zip_with({match_starts(text, pattern)}, regexp_extract_all({text}, {p}, 0), "
            f"(s, t) -> named_struct('start', s, 'text', t))")


def trim_unicode(text: str) -> str:
    return f"regexp_replace({text}, {lit(EDGE_WHITESPACE)}, '')"


def is_alphabetic_entity(entity: str) -> str:
    """Entity is all letters once '.', '-', space and '#' are removed (and something remains)."""
    return f"coalesce(translate({entity}, {lit(ALPHA_TEST_IGNORED)}, '') rlike {lit(ALPHA_ONLY)}, false)"


def words(text: str) -> str:
    """Maximal runs of letters of the lower-cased text."""
    return f"regexp_extract_all(lower({text}), {lit(WORD)}, 0)"


def polarity(tokens: str, value_of, negators: str) -> str:
    """Mean lexicon polarity of ``tokens`` with negation, 0.0 without any lexicon token.

    ``value_of`` gives the SQL for a token's value in thousandths (null if it has none) and
    ``negators`` is an array<string>. Contributions are summed as exact integers (half
    thousandths), so the order of summation cannot change the result.
    """
    contrib = (
        f"filter(transform({tokens}, (t, i) -> {value_of('t')} * "
        f"if(i > 0 AND array_contains({negators}, get({tokens}, i - 1)), -1, 2)), c -> c IS NOT NULL)"
    )
    return (f"coalesce(try_divide(aggregate({contrib}, 0L, (a, c) -> a + c), "
            f"2000.0D * size({contrib})), 0.0D)")


def any_of(words) -> str:
    """Regex for any of ``words``, the longest that fits first.

    Words with a common beginning share it, so a position is not tried word by word.
    """
    branches = []
    for _, group in groupby(sorted(w for w in words if w), key=lambda w: w[0]):
        group = list(group)
        start = commonprefix(group)
        branches.append(re.escape(start) + any_of({w[len(start):] for w in group}))
    if not branches:
        return ""
    return f"(?:{'|'.join(branches)})" + ("?" if "" in words else "")
