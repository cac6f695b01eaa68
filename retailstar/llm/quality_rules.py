"""Quality rules learned from labelled documents, applied as column expressions.

A decision list is learned by sequential covering.  Each rule grows one
threshold condition at a time, taking the one that best separates bad from
good documents among those no earlier rule covers, and is then pruned on
documents held back from growing.  Learning reads only grouped counts; the
result is an ordered chain of ``when`` conditions that runs inside the scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.text import SPACE, documents, words, written
from retailstar.sources.tables import read_table

SYMBOLS = "[#*$%&|<>]"
FEATURES = ("word_length", "symbol_share", "upper_share", "mark_share", "repeat_share", "dup_line_share", "word_count")
QUANTILES = [0.005, 0.01, 0.02, *(i / 32 for i in range(1, 32)), 0.98, 0.99, 0.995]


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or at most it when ``above`` is false."""
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def decision(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a document, else NULL."""
    out = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        out = out.when(holds(rule), F.lit(number))
    return out


def _repeated_words(tokens: Column) -> Column:
    """Words lying in a three-word window that occurs twice or more."""
    n = F.size(tokens)
    windows = F.arrays_zip(tokens.alias("a"), F.slice(tokens, 2, n).alias("b"), F.slice(tokens, 3, n).alias("c"))
    keyed = F.sort_array(F.transform(
        F.slice(windows, 1, F.greatest(n - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w["a"], w["b"], w["c"]).alias("h"), i.alias("i"))))

    def covered(s: Column) -> Column:
        pairs = F.filter(F.arrays_zip(s.alias("x"), F.slice(s, 2, F.size(s)).alias("y")),
                         lambda p: p["x"]["h"] == p["y"]["h"])
        places = F.flatten(F.transform(pairs, lambda p: F.array(
            *(p[side]["i"] + k for side in "xy" for k in range(3)))))
        return F.size(F.array_distinct(places))
    # A one-element array binds the sorted windows, so they are sorted once.
    return F.transform(F.array(keyed), covered)[0]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with its text's counts and the learnable ``FEATURES``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACE + "+", "")) > 0)
    docs = docs.drop("_words", "_lines").withColumns({"_words": words(F.col("text")), "_lines": lines})
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words")).cast("long"),
        "n_upper": (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long"),
        "n_marks": F.regexp_count(text, F.lit("[!?|=_~^]")).cast("long"),
    }).drop("_words", "_lines")
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return docs.withColumns({
        "word_length": F.col("word_chars") / n, "symbol_share": F.col("n_symbols") / chars,
        "upper_share": F.col("n_upper") / chars, "mark_share": F.col("n_marks") / chars,
        "repeat_share": F.col("n_repeat_words") / n,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "word_count": F.col("n_words").cast("double")})


def base_failed() -> Column:
    """Too short to judge, or mostly made of repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], max_conditions: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions:
        # Bad and good documents per feature and threshold interval.
        counts = {(f, b): (bad, good) for f, b, bad, good in (
            rows.where(holds(rule)).select("bad", F.posexplode("bins").alias("f", "b"))
            .groupBy("f", "b").agg(F.sum("bad"), F.sum(1 - F.col("bad"))).collect())}
        bad, good = (sum(v[k] for (f, _), v in counts.items() if f == 0) for k in (0, 1))
        if not bad or not good:
            break
        best, gain = None, 0.0
        for f, name in enumerate(FEATURES):
            p = q = 0
            for b, cut in enumerate(cuts[name]):
                p, q = (x + y for x, y in zip((p, q), counts.get((f, b), (0, 0))))
                for above, x, y in ((False, p, q), (True, bad - p, good - q)):
                    if x and x * (math.log(x / (x + y)) - math.log(bad / (bad + good))) > gain:
                        gain = x * (math.log(x / (x + y)) - math.log(bad / (bad + good)))
                        best = Condition(name, above, cut)
        if best is None or best in rule:
            break
        rule += (best,)
    return rule


def _prune(rows: DataFrame, rule: Rule, min_precision: float) -> Rule:
    """The shortest start of the rule that is best on held-back documents;
    none if even that rejects too many good ones."""
    starts = [rule[:k] for k in range(1, len(rule) + 1)]
    if not starts:
        return ()
    hits = rows.agg(*(F.sum(F.when(holds(s), v).otherwise(0)) for s in starts
                      for v in (F.col("bad"), 1 - F.col("bad")))).first()
    scored = [((p := hits[2 * k] or 0), (q := hits[2 * k + 1] or 0), (p - q) / (p + q) if p + q else -1.0)
              for k in range(len(starts))]
    best = max(range(len(starts)), key=lambda k: (scored[k][2], -k))
    p, q, _ = scored[best]
    return starts[best] if p and p >= min_precision * (p + q) else ()


def _interval(feature: str, cuts: list[float]) -> Column:
    """How many of the thresholds lie below the feature."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut < F.col(feature)))


def learn_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_rules: int = 8,
                max_conditions: int = 3, min_precision: float = 0.9) -> list[Rule]:
    """Rules that reject documents labelled ``quality`` 0.

    Learns from at most ``max_labelled`` labelled documents, chosen by hash.
    Without labels of both kinds there is nothing to learn and no rule.
    """
    spark = docs.sparkSession
    sample = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = with_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    # Filtered after writing: earlier, the filter would move below the join and
    # work out the statistics of every document.
    rows = written(spark, rows.select(
        base_failed().alias("failed"), (F.col("quality") == 0).cast("int").alias("bad"),
        (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("held"), *FEATURES), "quality-sample").where("not failed")
    quantiles = rows.agg(*(F.percentile_approx(f, QUANTILES, 10_000) for f in FEATURES)).first()
    cuts = {f: sorted(set(q or [])) for f, q in zip(FEATURES, quantiles)}
    rows = written(spark, rows.withColumn("bins", F.array(*(_interval(f, cuts[f]) for f in FEATURES))).coalesce(2),
                   "quality-bins")
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows.where(decision(rules).isNull())
        rule = _prune(left.where("held"), _grow(left.where("not held"), cuts, max_conditions), min_precision)
        if not rule:
            break
        rules.append(rule)
    return rules


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base test and every learned rule.

    A NULL or empty text has no words and fails.
    """
    rules = learn_rules(docs, labels)
    rows = with_statistics(docs.select("text", F.struct("*").alias("_row")))
    return rows.where(~base_failed() & decision(rules).isNull()).select("_row.*")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = documents(spark, root).select("doc_id", "text")
    rules = learn_rules(docs, read_table(spark, root, "labels"))
    return with_statistics(docs).withColumns({"base_failed": base_failed(), "rule": decision(rules)}).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "rule",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"))
