"""A trained tagger of entity names, one for each language.

Known names mark the tokens of a sample of bodies as beginning, inside or outside of a name. From
these an averaged perceptron learns weights for what a token and its neighbours look like, and the
likeliest sequence of marks (Viterbi) then finds names in any body, also such as nobody listed.
Sentences with capitalised words that are neither known names nor common words teach nothing, since
such a word may be a name that is missing from the list.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions import text as tx
from newsprism.operators.text import gazetteer_tagger

# Bodies that a language's tagger is trained on, at most, and characters of each.
TRAINING_BODIES = 600
EPOCHS = 5

# Words that occur in lower case are told by hash, in so many buckets.
WORD_BUCKETS = 1 << 22

TOKEN = regex.compile(r"(?:\p{Lu}\.){2,}|#?[\p{L}\p{N}]+(?:[.&'’-][\p{L}\p{N}]+)*|[^\s]")
LOWER_WORD = r"(?<!\p{L})\p{Ll}+(?!\p{L})"
OUTSIDE, BEGIN, INSIDE = 0, 1, 2


def common_words(articles: DataFrame) -> dict[str, np.ndarray]:
    """For each language, which buckets hold words that occur in lower case in some body."""
    found = F.expr(f"array_distinct(regexp_extract_all(body, {tx.lit(LOWER_WORD)}, 0))")
    words = articles.where("body IS NOT NULL").select("lang", F.explode(found).alias("w"))
    rows = words.select("lang", (F.crc32(F.col("w").cast("binary")) % WORD_BUCKETS).cast("int").alias("b"))
    out: dict[str, np.ndarray] = {}
    for r in rows.distinct().groupBy("lang").agg(F.collect_list("b").alias("buckets")).collect():
        out[r["lang"]] = np.zeros(WORD_BUCKETS, bool)
        out[r["lang"]][r["buckets"]] = True
    return out


def _is_common(word: str, common: np.ndarray) -> bool:
    return bool(common[zlib.crc32(word.lower().encode()) % WORD_BUCKETS])


def _look(token: str, common: np.ndarray) -> str:
    """What kind of token this is: its first character, and whether it occurs in lower case."""
    first = token[0]
    kind = ("#" if first == "#" and len(token) > 1 else "9" if first.isdigit() else
            "X" if first.isupper() else "x" if first.isalpha() else first)
    return kind + ("." if "." in token[1:] or "&" in token else "") + (
        "c" if kind == "X" and _is_common(token, common) else "")


def _runs(body: str, common: np.ndarray) -> Iterable[list[tuple[int, str, str]]]:
    """Runs of tokens (start, token, look) that can hold names: capitalised ones and those between."""
    tokens = [(m.start(), m.group(), _look(m.group(), common)) for m in TOKEN.finditer(body)]
    able = [t[2][0] in "X#" for t in tokens]
    run: list[tuple[int, str, str]] = []
    for i, token in enumerate(tokens):
        near = able[i] or (i > 0 and able[i - 1]) or (i + 1 < len(tokens) and able[i + 1])
        if near:
            run.append(token)
        if run and (not near or token[2][0] in ".!?" or i + 1 == len(tokens)):
            yield run
            run = []


def _features(run: list[tuple[int, str, str]], i: int) -> list[str]:
    token, look = run[i][1:]
    before = run[i - 1][2] if i else "^"
    after = run[i + 1][2] if i + 1 < len(run) else "$"
    return [look, f"w={token}", f"<{before} {look}", f">{look} {after}", f"{before} {look} {after}",
            f"<w={run[i - 1][1] if i else ''} {look}", f"+{look} {token[-3:]}", f"-{look} {token[:3]}"]


def _best_marks(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """The likeliest marks; a name can't go on where none has begun."""
    total, back = scores[0].copy(), []
    total[INSIDE] = -np.inf
    for row in scores[1:]:
        ways = total[:, None] + moves
        ways[OUTSIDE, INSIDE] = -np.inf
        back.append(ways.argmax(axis=0))
        total = ways.max(axis=0) + row
    marks = [int(total.argmax())]
    for step in reversed(back):
        marks.append(int(step[marks[-1]]))
    return marks[::-1]


def train(bodies: list[str], names: list[str], common: np.ndarray, seed: int = 0) -> dict:
    """Weights of a language's tagger: for each feature and each step from mark to mark."""
    find = gazetteer_tagger({"": names})("")
    examples = []
    for body in bodies:
        marks_at = {}
        for start, name in find(body):
            for k, m in enumerate(TOKEN.finditer(name)):
                marks_at[start + m.start()] = INSIDE if k else BEGIN
        for run in _runs(body, common):
            marks = [marks_at.get(start, OUTSIDE) for start, _, _ in run]
            if all(mark or look[0] not in "X#" or look.endswith("c") for mark, (_, _, look) in zip(marks, run)):
                examples.append(([_features(run, i) for i in range(len(run))], marks))
    weights: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(3))
    sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(3))
    moves, move_sums, step = np.zeros((3, 3)), np.zeros((3, 3)), 1
    random = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for k in random.permutation(len(examples)):
            features, marks = examples[k]
            found = _best_marks(np.array([sum(weights[f] for f in at) for at in features]), moves)
            step += 1
            if found == marks:
                continue
            for i, at in enumerate(features):
                for mark, by in ((marks[i], 1.0), (found[i], -1.0)):
                    for f in at:
                        weights[f][mark] += by
                        sums[f][mark] += by * step
                    if i:
                        before = marks[i - 1] if by > 0 else found[i - 1]
                        moves[before, mark] += by
                        move_sums[before, mark] += by * step
    return {"moves": (moves - move_sums / step).tolist(),
            "weights": {f: (w - sums[f] / step).round(4).tolist() for f, w in weights.items() if w.any() or sums[f].any()}}


def tagger(model: dict, common: np.ndarray) -> Callable[[str], list[tuple[int, str]]]:
    """Function that gives the (start, text) of each name in a body."""
    weights, moves, nothing = model["weights"], np.array(model["moves"]), [0.0] * 3

    def tag(body: str) -> list[tuple[int, str]]:
        out = []
        for run in _runs(body, common):
            marks = _best_marks(np.array([np.sum([weights.get(f, nothing) for f in _features(run, i)], axis=0)
                                          for i in range(len(run))]), moves)
            i = 0
            while i < len(run):
                first = i
                i += 1
                if marks[first] != BEGIN:
                    continue
                while i < len(run) and marks[i] == INSIDE:
                    i += 1
                start, end = run[first][0], run[i - 1][0] + len(run[i - 1][1])
                # A single word that occurs in lower case is no name, whatever it looks like.
                if i > first + 1 or not _is_common(run[first][1], common):
                    out.append((start, body[start:end]))
        return out
    return tag


def trained(articles: DataFrame, names: dict[str, list[str]], common: dict[str, np.ndarray],
            bodies: int = TRAINING_BODIES) -> DataFrame:
    """One row per language with a trained tagger as JSON: lang, model.

    Each language is trained in a task of its own, on ``bodies`` distinct ones at most, in the order of
    a hash.
    """
    shared = articles.sparkSession.sparkContext.broadcast((names, common))
    clean = articles.where("body != ''").select("lang", F.expr(tx.clean_body("body")).alias("body"))
    sample = None
    for lang in sorted(names):
        part = clean.where(F.col("lang") == lang).distinct().orderBy(F.xxhash64("body"), "body").limit(bodies)
        sample = part if sample is None else sample.unionByName(part)
    if sample is None:
        return articles.sparkSession.createDataFrame([], "lang string, model string")

    def fit(rows):
        import pandas as pd
        lang = rows["lang"].iloc[0]
        names, common = shared.value
        model = train(sorted(rows["body"]), names[lang], common.get(lang, np.zeros(WORD_BUCKETS, bool)))
        return pd.DataFrame({"lang": [lang], "model": [json.dumps(model)]})

    return sample.groupBy("lang").applyInPandas(fit, "lang string, model string")


def tagger_factory(models: DataFrame, common: dict[str, np.ndarray]) -> Callable[[str], Callable]:
    """Taggers by language, for ``operators.text.tag_with_model``; others find nothing."""
    loaded = models.sparkSession.sparkContext.broadcast(
        ({r["lang"]: r["model"] for r in models.collect()}, common))

    def factory(lang: str):
        models, common = loaded.value
        if lang not in models:
            return lambda body: []
        return tagger(json.loads(models[lang]), common.get(lang, np.zeros(WORD_BUCKETS, bool)))
    return factory


def tagged(articles: DataFrame, factory: Callable[[str], Callable]) -> DataFrame:
    """The articles' columns but the body, with a row per mention: start and entity."""
    from pyspark.sql.functions import pandas_udf
    keep = [c for c in articles.columns if c != "body"]
    made: dict[str, Callable] = {}

    def find(bodies, langs):
        import pandas as pd
        return pd.Series([[{"start": s, "entity": t} for s, t in
                           (made.get(lang) or made.setdefault(lang, factory(lang)))(body)]
                          for body, lang in zip(bodies, langs)])

    find.__annotations__ = {}
    mentions = pandas_udf(find, "array<struct<start:int,entity:string>>", 200)
    clean = articles.where(F.col("body").isNotNull()).withColumn("body", F.expr(tx.clean_body("body")))
    return clean.select(*keep, F.explode(mentions("body", "lang")).alias("m")).select(*keep, "m.*")
