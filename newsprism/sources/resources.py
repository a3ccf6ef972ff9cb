"""Language resources: stop words, sentiment lexicon, negators and the gazetteer of known names.

They are small tables of fixed size. Each is size-checked before it is turned
into a literal value shipped with the query plan to every task; a table above
the bound is refused rather than broadcast blindly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from newsprism.catalog import read_table
from newsprism.config import MAX_RESOURCE_ROWS
from newsprism.functions.text import any_of, lit


def _bounded_rows(df: DataFrame, name: str, limit: int):
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"resource table {name} has more than {limit} rows; "
                         "raise MAX_RESOURCE_ROWS only if every task can hold it")
    return rows


@dataclass
class LanguageResources:
    """Per-language resources; keys are language codes such as 'en', 'pt', 'es'."""

    stop_words: dict[str, set[str]] = field(default_factory=dict)
    lexicon: dict[str, dict[str, int]] = field(default_factory=dict)
    negators: dict[str, set[str]] = field(default_factory=dict)
    gazetteer: dict[str, set[str]] = field(default_factory=dict)

    @classmethod
    def from_tables(cls, stop_words: DataFrame | None = None, lexicon: DataFrame | None = None,
                    negators: DataFrame | None = None, gazetteer: DataFrame | None = None,
                    limit: int = MAX_RESOURCE_ROWS) -> "LanguageResources":
        res = cls()
        if stop_words is not None:
            for r in _bounded_rows(stop_words.select("lang", "word"), "stop_words", limit):
                res.stop_words.setdefault(r["lang"], set()).add(r["word"])
        if lexicon is not None:
            for r in _bounded_rows(lexicon.select("lang", "token", "polarity_milli"), "lexicon",
                                   limit):
                res.lexicon.setdefault(r["lang"], {})[r["token"]] = int(r["polarity_milli"])
        if negators is not None:
            for r in _bounded_rows(negators.select("lang", "word"), "negators", limit):
                res.negators.setdefault(r["lang"], set()).add(r["word"])
        if gazetteer is not None:
            for r in _bounded_rows(gazetteer.select("lang", "name"), "gazetteer", limit):
                res.gazetteer.setdefault(r["lang"], set()).add(r["name"])
        return res

    # SQL literals -----------------------------------------------------------------

    def stop_words_sql(self) -> str:
        return _map_of_arrays(self.stop_words)

    def negators_sql(self) -> str:
        return _map_of_arrays(self.negators)

    def lexicon_sql(self) -> str:
        if not self.lexicon:
            return "cast(map() as map<string,map<string,int>>)"
        inner = []
        for lang in sorted(self.lexicon):
            entries = self.lexicon[lang]
            if entries:
                body = ", ".join(f"{lit(t)}, {v}" for t, v in sorted(entries.items()))
                inner.append(f"{lit(lang)}, map({body})")
            else:
                inner.append(f"{lit(lang)}, cast(map() as map<string,int>)")
        return f"map({', '.join(inner)})"

    def lexicon_value_sql(self, token: str, lang: str = "lang") -> str:
        """Value of a token in the lexicon of a language, null if it has none.

        A map literal is searched entry by entry, so the few tokens that some lexicon lists are
        told from the rest first, by a list that Spark looks up by hash.
        """
        listed = {t for entries in self.lexicon.values() for t in entries}
        return _listed_only(token, listed,
                            f"try_element_at(try_element_at({self.lexicon_sql()}, {lang}), {token})")

    def gazetteer_patterns(self) -> dict[str, str]:
        """Per language, one regex matching any known name, longest names first.

        A match may not touch a letter or digit on either side; at a given start
        the longest listed name that fits wins.
        """
        out = {}
        for lang, names in self.gazetteer.items():
            names = {n for n in names if n}
            if names:
                first = "".join(sorted({re.escape(n[0]) for n in names}))
                out[lang] = (rf"(?=[{first}])(?<![\p{{L}}\p{{N}}]){any_of(names)}"
                             r"(?![\p{L}\p{N}])")
        return out


def _listed_only(token: str, listed, value: str) -> str:
    """SQL: ``value`` for tokens among ``listed``, null for all others."""
    if not listed:
        return "cast(null as int)"
    return f"if({token} IN ({', '.join(lit(t) for t in sorted(listed))}), {value}, null)"


def _map_of_arrays(d: dict[str, set[str]]) -> str:
    if not d:
        return "cast(map() as map<string,array<string>>)"
    parts = []
    for lang in sorted(d):
        words = sorted(d[lang])
        arr = f"array({', '.join(lit(w) for w in words)})" if words else "cast(array() as array<string>)"
        parts.append(f"{lit(lang)}, {arr}")
    return f"map({', '.join(parts)})"


def load_resources(spark: SparkSession, tables_dir: str, names=("stop_words", "lexicon",
                                                                "negators", "gazetteer")
                   ) -> LanguageResources:
    """Read the resource tables stored in ``tables_dir`` (missing names are left empty)."""
    kwargs = {n: read_table(spark, tables_dir, n) for n in names}
    return LanguageResources.from_tables(**kwargs)
