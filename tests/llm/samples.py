"""Small corpora for the tests, made up here, with the odd rows that real ones have."""

from __future__ import annotations

import random

DOCUMENT = "doc_id bigint, text string, source string, tag string, found int, shard int"

# Lines of dummy words; none of this is real text.
WORDS = ("the of and to in is was he for it with as his on be at by had not are but from or have "
         "an they which one you were her all she there would their we him been has when who will "
         "more no if out so said what up its about into than them can only other new some could "
         "time these two may then do first any my now such like our over man me even most made "
         "after also did many before must through years where much your way well down should").split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ly", "ed"]) for _ in range(n))


def odd_documents(seed: int = 0, n: int = 60) -> list[tuple]:
    """Copies, near copies, shared passages, ties, repeated rows, nulls, empty and long texts."""
    rng = random.Random(seed)
    passage = sentence(rng, 60)
    texts = [sentence(rng, rng.choice([1, 3, 25, 80, 200])) for _ in range(n)]
    texts += [texts[i] for i in range(0, n, 5)]
    texts += [f"{sentence(rng, 9)} {passage}\n{sentence(rng, 30)}" for _ in range(6)]
    for i in range(0, n, 4):
        words = texts[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, None, "", " \t\n", "one", "One", "ÄÖ ü é", "a\x00b c", " x y", "x " * 300,
              sentence(rng, 5000), passage.replace(" ", "\t\n"), passage.upper()]
    sources = ["a", "b", "c", "ä", None]
    rows = [(i, text, "a" if i % 3 == 0 else sources[i % 5], "x", i, 1)
            for i, text in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[0], rows[0], rows[7], (None, passage, "a", None, None, None)]


def unique_documents(seed: int = 0, n: int = 60) -> list[tuple]:
    """The same without repeated rows and null ids."""
    return [row for row in dict.fromkeys(odd_documents(seed, n)) if row[0] is not None]


def words_of(text: str | None) -> list[str]:
    """Words between ASCII white space."""
    out, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            out += [word] if word else []
            word = ""
        else:
            word += c
    return out


def lower_ascii(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
