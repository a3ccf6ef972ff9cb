"""Plain-Python statement of the text rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import regex

TOK = r"\p{Lu}[\p{L}\p{N}]*(?:[.-][\p{L}\p{N}]+){0,3}"
CAND = regex.compile("#?" + TOK + "(?: " + TOK + "){0,3}")
WORD = regex.compile(r"\p{L}+")
UPPER = regex.compile(r"\p{Lu}")
LETTER = regex.compile(r"\p{L}")
LETTER_OR_DIGIT = regex.compile(r"[\p{L}\p{N}]")


def sentences(body: str):
    """[(idx, start, end, text)] by scanning characters for boundaries."""
    b = body.replace("\r", " ").replace("\n", " ")
    cuts = []
    for j, ch in enumerate(b):
        if ch != " " or j == 0 or b[j - 1] not in ".!?":
            continue
        initial = (j >= 2 and UPPER.fullmatch(b[j - 2])
                   and (j < 3 or not LETTER.fullmatch(b[j - 3])))
        if not initial:
            cuts.append(j)
    out, start = [], 0
    for k, c in enumerate(cuts + [len(b)]):
        out.append((k, start, c, b[start:c]))
        start = c + 1
    return out


def candidates(body: str):
    """[(sentence_idx, start, text)]"""
    out = []
    for idx, start, _, text in sentences(body):
        for m in CAND.finditer(text):
            out.append((idx, start + m.start(), m.group(0)))
    return out


def valid(entity: str, lang: str, stop: dict) -> bool:
    e = entity.strip()
    t = "".join(ch for ch in e if ch not in ".- #")
    return bool(e) and bool(t) and all(LETTER.fullmatch(ch) for ch in t) and \
        e.lower() not in stop.get(lang, set())


def polarity(text: str, lang: str, lexicon: dict, negators: dict) -> float:
    toks = WORD.findall(text.lower())
    lex = lexicon.get(lang, {})
    neg = negators.get(lang, set())
    vals = []
    for i, t in enumerate(toks):
        if t in lex:
            v = lex[t] / 1000.0
            if i > 0 and toks[i - 1] in neg:
                v *= -0.5
            vals.append(v)
    return sum(vals) / len(vals) if vals else 0.0


def gazetteer(body: str, names: set):
    """[(start, name)]: leftmost, then longest, scanning on after each match."""
    b = body.replace("\r", " ").replace("\n", " ")
    ordered = sorted(names, key=len, reverse=True)
    out, i = [], 0
    while i < len(b):
        hit = None
        if i == 0 or not LETTER_OR_DIGIT.fullmatch(b[i - 1]):
            for n in ordered:
                if n and b.startswith(n, i):
                    after = i + len(n)
                    if after >= len(b) or not LETTER_OR_DIGIT.fullmatch(b[after]):
                        hit = n
                        break
        if hit:
            out.append((i, hit))
            i += len(hit)
        else:
            i += 1
    return out
