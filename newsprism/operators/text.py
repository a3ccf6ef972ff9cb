"""Entity and sentence-sentiment analysis of articles, as per-row DataFrame transforms.

Input articles carry key columns (e.g. partition and offset of a topic
record), a ``body``, the analysis ``lang`` and any other columns to keep
(region, url, timestamp, ...). Everything here is row-local: no shuffle, no
Python worker, valid in batch and streaming queries alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.functions import text as tx
from newsprism.sources.resources import LanguageResources


def _carry(df: DataFrame, drop: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in drop]


def _split_articles(articles: DataFrame) -> DataFrame:
    """Articles that have a body, with their sentences in place of it.

    ``_parts`` holds the sentence texts, ``_starts`` and ``sentence_ends`` (exclusive) their offsets.
    """
    keep = _carry(articles, ["body"])
    parts = F.expr(tx.sentence_parts(tx.clean_body("body")))
    return (articles.where(F.col("body").isNotNull() & (F.col("body") != ""))
            .select(*keep, parts.alias("_parts"))
            .withColumn("_starts", F.expr(tx.part_starts("_parts")))
            .withColumn("sentence_ends", F.expr(
                "zip_with(_starts, _parts, (s, p) -> s + length(p))")))


def sentences(articles: DataFrame) -> DataFrame:
    """One row per sentence: sentence_idx, start, end (exclusive), text; body dropped.

    Null or empty bodies give no rows.
    """
    keep = _carry(articles, ["body"])
    exploded = _split_articles(articles).select(
        *keep,
        F.posexplode(F.arrays_zip(F.col("_parts").alias("text"), F.col("_starts").alias("start")))
        .alias("sentence_idx", "_s"))
    return exploded.select(
        *keep, F.col("sentence_idx").cast("int"), F.col("_s.start").alias("start"),
        (F.col("_s.start") + F.length("_s.text")).alias("end"), F.col("_s.text").alias("text"))


def candidate_array(text: str = "text") -> Column:
    """array<struct<start,text>> of entity candidates of a sentence (offsets in the sentence)."""
    return F.expr(tx.matches_with_starts(text, tx.ENTITY_CANDIDATE))


def entity_candidates(sentence_rows: DataFrame) -> DataFrame:
    """One row per entity candidate: start (body offset) and the matched ``entity`` text."""
    keep = _carry(sentence_rows, ["text", "start", "end"])
    return sentence_rows.select(
        *keep, F.col("start").alias("_base"), F.explode(candidate_array()).alias("_c")
    ).select(*keep, (F.col("_base") + F.col("_c.start")).cast("int").alias("start"),
             F.col("_c.text").alias("entity"))


def _valid_sql(entity: str, res: LanguageResources, lang: str = "lang") -> str:
    """SQL: a trimmed entity is non-empty, alphabetic apart from '.- #', and not a stop word."""
    stop = (f"coalesce(try_element_at({res.stop_words_sql()}, {lang}), "
            f"cast(array() as array<string>))")
    return (f"{entity} != '' AND {tx.is_alphabetic_entity(entity)} "
            f"AND NOT array_contains({stop}, lower({entity}))")


def filter_entities(candidates: DataFrame, res: LanguageResources) -> DataFrame:
    """Trim each candidate (Unicode white space) and add ``valid``."""
    trimmed = candidates.withColumn("entity", F.expr(tx.trim_unicode("entity")))
    return trimmed.withColumn("valid", F.expr(_valid_sql("entity", res)))


def polarity_sql(res: LanguageResources, text: str = "text", lang: str = "lang") -> str:
    """SQL: polarity of a sentence from the lexicon and the negators of its language."""
    negators = (f"coalesce(try_element_at({res.negators_sql()}, {lang}), "
                f"cast(array() as array<string>))")
    return tx.polarity(tx.words(text), lambda t: res.lexicon_value_sql(t, lang), negators)


def sentence_polarity(sentence_rows: DataFrame, res: LanguageResources) -> DataFrame:
    return sentence_rows.withColumn("polarity", F.expr(polarity_sql(res)))


def mention_sentiment(articles: DataFrame, res: LanguageResources,
                      with_scored: bool = False) -> DataFrame:
    """One row per valid entity occurrence, scored by the polarity of its sentence.

    Candidates never span a sentence boundary, so each one's sentence is the
    one it was found in. Only sentences holding a valid entity are scored.
    Output keeps the article columns (body dropped) plus start, entity, sentiment and, on request,
    ``scored``: whether the sentence has a word of the lexicon.
    """
    sents = sentences(articles)
    keep = _carry(sents, ["text", "start", "end", "sentence_idx"])
    valid_cands = F.expr(valid_candidates_sql(res))
    with_cands = sents.withColumn("_vc", valid_cands).where(F.size("_vc") > 0)
    scored = with_cands.withColumn("_pol", F.expr(polarity_sql(res)))
    if with_scored:
        keep = keep + ["scored"]
        scored = scored.withColumn("scored", F.expr(
            f"exists({tx.words('text')}, t -> {res.lexicon_value_sql('t')} IS NOT NULL)"))
    return scored.select(
        *keep, F.col("start").alias("_base"), "_pol", F.explode("_vc").alias("_m")
    ).select(*keep, (F.col("_base") + F.col("_m.start")).cast("int").alias("start"),
             F.col("_m.entity").alias("entity"), F.col("_pol").alias("sentiment"))


def valid_candidates_sql(res: LanguageResources, text: str = "text", lang: str = "lang") -> str:
    """SQL: array<struct<start,entity>> of the valid, trimmed entity candidates of a sentence."""
    trimmed = tx.trim_unicode("c.text")
    return (
        f"filter(transform({tx.matches_with_starts(text, tx.ENTITY_CANDIDATE)}, "
        f"c -> named_struct('start', c.start, 'entity', {trimmed})), "
        f"c -> {_valid_sql('c.entity', res, lang)})")


def register_mention_function(spark, res: LanguageResources,
                              name: str = "entity_mentions_scored") -> str:
    """Register a SQL table function giving an article's scored mentions.

    ``name(body, region, url, ts)`` returns (start, entity, sentiment, url,
    region, timestamp): the same rows as ``mention_sentiment`` for that article,
    computed by the same native expressions. Use it laterally, e.g.
    ``SELECT a.id, m.* FROM articles a, LATERAL name(a.body, a.region, a.url, a.timestamp) m``.
    """
    from newsprism.config import EXCLUDED_REGIONS, LANGUAGE_BY_REGION, DEFAULT_LANGUAGE
    lang = "CASE " + " ".join(f"WHEN region = {tx.lit(r)} THEN {tx.lit(l)}"
                              for r, l in LANGUAGE_BY_REGION.items())
    lang += f" ELSE {tx.lit(DEFAULT_LANGUAGE)} END"
    excluded = ", ".join(tx.lit(r) for r in EXCLUDED_REGIONS)
    sentence = (f"flatten(transform(filter(array({valid_candidates_sql(res)}), vc -> size(vc) > 0), "
                f"vc -> transform(array({polarity_sql(res)}), pol -> transform(vc, v -> named_struct("
                f"'start', cast(base + v.start AS int), 'entity', v.entity, 'sentiment', pol)))[0]))")
    mentions = (f"transform(array({tx.sentence_parts(tx.clean_body('body'))}), parts -> "
                f"transform(array({lang}), lang -> flatten(zip_with(parts, {tx.part_starts('parts')}, "
                f"(text, base) -> {sentence})))[0])[0]")
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(body STRING, region STRING, url STRING, ts TIMESTAMP)
RETURNS TABLE (start INT, entity STRING, sentiment DOUBLE, url STRING, region STRING,
               timestamp TIMESTAMP)
RETURN
  SELECT m.start, m.entity, m.sentiment, url, region, ts AS timestamp
  FROM LATERAL explode(
    CASE WHEN body != '' AND region IS NOT NULL AND region NOT IN ({excluded}) THEN {mentions} END) t(m)
""")
    return name


def tag_with_model(articles: DataFrame, tagger_factory, res: LanguageResources) -> DataFrame:
    """Mentions from a caller-supplied per-language entity model, scored by their sentences.

    ``tagger_factory(lang)`` returns a callable mapping a cleaned body to an
    iterable of (start, text) mentions with code-point offsets; it is built at
    most once per language in each Python worker and applied to Arrow batches
    of bodies. Its mentions are trimmed and filtered like candidates, placed by
    the as-of rule on the article's sentences and scored with the sentence
    polarity. Everything except the model call stays in native expressions.
    """
    import pandas as pd
    from pyspark.sql.functions import PandasUDFType, pandas_udf

    cache = {}

    def run_model(bodies, langs):
        out = []
        for body, lang in zip(bodies, langs):
            if body is None:
                out.append([])
                continue
            if lang not in cache:
                cache[lang] = tagger_factory(lang)
            out.append([{"start": int(s), "text": t} for s, t in cache[lang](body)])
        return pd.Series(out)

    run_model = pandas_udf(run_model, "array<struct<start:int,text:string>>",
                           PandasUDFType.SCALAR)

    keep = _carry(articles, ["body"])
    # The cleaned body rides along, since the model reads it whole.
    split = _split_articles(articles.withColumn("_clean", F.expr(tx.clean_body("body"))))
    tagged = split.select(
        *keep, "sentence_ends",
        F.expr(f"transform(_parts, text -> {polarity_sql(res)})").alias("_polarities"),
        run_model(F.col("_clean"), F.col("lang")).alias("mentions"))
    scored = F.expr(f"transform({_PLACED}, p -> named_struct('start', p.mention.start, "
                    "'entity', p.mention.text, 'sentence_idx', p.sentence_idx, "
                    "'sentiment', get(_polarities, p.sentence_idx)))")
    mentions = tagged.select(*keep, F.explode(scored).alias("_m")).select(*keep, "_m.*")
    return filter_entities(mentions, res).where("valid").drop("valid")


def gazetteer_tagger(names_by_lang: dict):
    """A tagger factory from known names per language: leftmost-longest whole-word matches."""
    def factory(lang):
        import ahocorasick
        import regex
        edge = regex.compile(r"[\p{L}\p{N}]")
        auto = ahocorasick.Automaton()
        for n in names_by_lang.get(lang, ()):
            if n:
                auto.add_word(n, n)
        if len(auto) == 0:
            return lambda body: []
        auto.make_automaton()

        def tag(body):
            out, pos = [], 0
            hits = sorted(((end - len(n) + 1, -len(n), n) for end, n in auto.iter(body)))
            for start, neg_len, n in hits:
                stop = start - neg_len
                if start < pos:
                    continue
                if start > 0 and edge.match(body[start - 1]):
                    continue
                if stop < len(body) and edge.match(body[stop]):
                    continue
                out.append((start, n))
                pos = stop
            return out
        return tag
    return factory


# SQL: an article's ``mentions``, each with the first sentence whose end is at or after its start.
# Those past the last end have no sentence and are left out.
_PLACED = ("filter(transform(mentions, m -> named_struct('mention', m, 'sentence_idx', "
           "size(filter(sentence_ends, e -> e < m.start)))), "
           "p -> p.sentence_idx < size(sentence_ends))")


def assign_sentences(articles: DataFrame) -> DataFrame:
    """As-of assignment: one row per mention, with the sentence_idx of its sentence.

    Each article has its ``mentions`` (array of structs with a ``start``) and ``sentence_ends``
    (ascending). They are matched inside the article's row, so there is no join and no mention
    row carries the ends. Other columns are kept.
    """
    keep = _carry(articles, ["mentions", "sentence_ends"])
    return articles.select(*keep, F.explode(F.expr(_PLACED)).alias("_p")).select(
        *keep, "_p.mention.*", "_p.sentence_idx")


def article_mentions(articles: DataFrame, res: LanguageResources) -> DataFrame:
    """Articles with the arrays that ``assign_sentences`` reads, in place of their body."""
    mentions = (f"flatten(zip_with(_parts, _starts, (text, base) -> transform("
                f"{valid_candidates_sql(res)}, v -> named_struct("
                f"'start', cast(base + v.start AS int), 'entity', v.entity))))")
    return _split_articles(articles).select(
        *_carry(articles, ["body"]), "sentence_ends", F.expr(mentions).alias("mentions"))


def gazetteer_matches(articles: DataFrame, res: LanguageResources) -> DataFrame:
    """Occurrences of known names of the article's language: start and name.

    Leftmost match wins, then the longest name; scanning resumes after a match.
    """
    keep = _carry(articles, ["body"])
    patterns = res.gazetteer_patterns()
    clean = tx.clean_body("body")
    expr = "cast(array() as array<struct<start:int,text:string>>)"
    for lang, pattern in sorted(patterns.items()):
        expr = (f"CASE WHEN lang = {tx.lit(lang)} THEN {tx.matches_with_starts('_clean', pattern)} "
                f"ELSE {expr} END")
    staged = articles.where(F.col("body").isNotNull()).withColumn("_clean", F.expr(clean))
    return staged.select(*keep, F.explode(F.expr(expr)).alias("_g")).select(
        *keep, F.col("_g.start").cast("int").alias("start"), F.col("_g.text").alias("name"))


def entity_positions(valid_mentions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per article and entity text, the ascending start offsets of its valid occurrences."""
    return valid_mentions.groupBy(*keys, "entity").agg(
        F.array_sort(F.collect_list(F.col("start").cast("int"))).alias("positions"))


def lexicon_coverage(articles: DataFrame, res: LanguageResources) -> DataFrame:
    """Per language: body tokens, tokens in the lexicon and distinct lexicon tokens seen."""
    toks = articles.where(F.col("body").isNotNull()).withColumn("_t", F.expr(tx.words("body")))
    matched = toks.select(
        "lang", F.size("_t").alias("_n"),
        F.expr(f"filter(_t, t -> {res.lexicon_value_sql('t')} IS NOT NULL)").alias("_m"))
    per_doc = matched.select("lang", "_n", F.size("_m").alias("_k"), F.explode_outer(
        F.array_distinct("_m")).alias("token"))
    per_token = per_doc.groupBy("lang", "token").agg(F.count(F.lit(1)).alias("_docs"))
    distinct = per_token.where(F.col("token").isNotNull()).groupBy("lang").agg(
        F.count(F.lit(1)).alias("distinct_matched"))
    totals = matched.groupBy("lang").agg(
        F.sum("_n").cast("long").alias("tokens"),
        F.sum(F.size("_m")).cast("long").alias("matched"))
    return totals.join(distinct, "lang", "left").select(
        "lang", "tokens", "matched",
        F.coalesce(F.col("distinct_matched"), F.lit(0)).cast("long").alias("distinct_matched"))


def lexicon_gaps(articles: DataFrame, res: LanguageResources) -> DataFrame:
    """Per language, the words in no language resource: their sentences and those' polarity.

    A sentence counts once for a word, however often it holds it. Only sentences with a word of
    the lexicon have a polarity to average.
    """
    value = res.lexicon_value_sql("t")
    known = ", ".join(f"coalesce(try_element_at({words}, lang), cast(array() as array<string>))"
                      for words in (res.stop_words_sql(), res.negators_sql()))
    rows = sentence_polarity(sentences(articles), res).withColumn(
        "_words", F.expr(tx.words("text"))).select(
        "lang", F.expr(f"if(exists(_words, t -> {value} IS NOT NULL), polarity, null)").alias("_scored"),
        F.explode(F.expr(f"array_except(filter(_words, t -> {value} IS NULL), concat({known}))")
                  ).alias("token"))
    return rows.groupBy("lang", "token").agg(
        F.count(F.lit(1)).alias("sentences"), F.count("_scored").alias("scored_sentences"),
        F.avg("_scored").alias("avg_polarity"))
