"""Quality rules with cut-offs that provably reject few good documents.

Fixed rules reject texts that are too short or mostly repetition.  Further
rules compare a measure of the text with a cut-off learnt from labelled
documents.  A cut-off is certified for a stratum of text lengths when the
exact binomial test rules out, at the chosen confidence, that it rejects more
than the allowed share of good documents.  Cut-offs of one rule are tested in
order from lenient to strict until one fails, which needs no correction; the
confidence is divided among the rules and strata (Bonferroni).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.tables import read_table, stored

BLANKS = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Share of good documents that all learnt rules together may reject, and the chance that this fails.
MAX_FALSE_REJECTION = 0.02
RISK = 0.05
#: Upper ends of the text lengths, in words, of all strata but the last.
STRATA = (200, 1000)
#: Cut-offs are multiples of 1 / STEPS.
STEPS = 64
#: Measures between 0 and 1 of which high values count against a text.
RULES = {
    "symbols": "least(n_symbols / n_words, 1)",
    "repeats": "n_repeat_words / n_words",
    "capitals": "least(n_capitals / word_chars, 1)",
    "same_lines": "least(n_dup_lines / n_lines, 1)",
}


def _repeated_words(words: str) -> Column:
    """Words covered by 3-word windows that occur more than once.

    Every window's hash and position share one long, the position in the
    lowest bits, so sorting them puts equal windows side by side.
    """
    packed = f"""
        transform(sequence(0, size({words}) - 3),
                  i -> shiftleft(xxhash64({words}[i], {words}[i + 1], {words}[i + 2]), place_bits) | i)"""
    repeated = """
        filter(packed, (x, k) -> coalesce(shiftrightunsigned(x ^ get(packed, k - 1), place_bits) = 0, false)
                              or coalesce(shiftrightunsigned(x ^ get(packed, k + 1), place_bits) = 0, false))"""
    covered = f"""
        aggregate(sort_array(transform({repeated}, x -> x & (shiftleft(1L, place_bits) - 1))),
                  named_struct('last', -3L, 'n', 0L),
                  (a, x) -> named_struct('last', x, 'n', a.n + least(3L, x - a.last)), a -> a.n)"""
    # The one-element array binds the sorted windows to a name, so that they are computed once per text.
    return F.expr(f"""
        case when size({words}) < 4 then 0L
             else transform(array(sort_array({packed})), packed -> {covered})[0] end""")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts behind the rules for every row: words, symbols, repeated lines and words."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("words", F.array_remove(F.split("text", BLANKS, -1), ""))
    rows = rows.withColumn("place_bits", F.expr("length(bin(size(words)))"))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    removed = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    return rows.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", BLANKS, "")).cast("long").alias("word_chars"),
        removed(r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words("words").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), removed(r"\p{Lu}").cast("long").alias("n_capitals"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """Chance of at most ``k`` successes in ``n`` trials."""
    log = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
    return min(1.0, math.fsum(math.exp(log(i)) for i in range(k + 1)))


def strictest_cutoff(good_by_step: dict[int, int], max_share: float, risk: float) -> int | None:
    """The lowest certified step; texts at or above it are rejected.

    ``good_by_step`` counts good documents by their measure's step.  None when
    there are too few good documents to certify even a cut-off that rejects none.
    """
    n, rejected, found = sum(good_by_step.values()), 0, None
    for step in range(STEPS, 0, -1):
        rejected += good_by_step.get(step, 0)
        if n == 0 or rejected > max_share * n or binomial_tail(rejected, n, max_share) > risk:
            break
        found = step
    return found


def _stratum() -> Column:
    out = F.lit(len(STRATA))
    for k in reversed(range(len(STRATA))):
        out = F.when(F.col("n_words") <= STRATA[k], k).otherwise(out)
    return out


def _step(rule: str) -> Column:
    return F.floor(F.expr(RULES[rule]) * STEPS).cast("int")


def certified_cutoffs(measured: DataFrame, labels: DataFrame, max_share: float = MAX_FALSE_REJECTION,
                      risk: float = RISK) -> dict[tuple[int, str], int]:
    """Cut-off steps by stratum and rule, from labelled texts that pass the fixed rules.

    The driver receives counts only: one row per stratum, rule and step.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    steps = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), _step(r).alias("step")) for r in RULES)))
    counts = (measured.where("not base_failed").join(good, "doc_id", "left_semi").select("stratum", steps.alias("x"))
              .groupBy("stratum", "x.rule", "x.step").count().collect())
    by: dict[tuple[int, str], dict[int, int]] = {}
    for c in counts:
        by.setdefault((c["stratum"], c["rule"]), {})[c["step"]] = c["count"]
    tests = len(RULES) * (len(STRATA) + 1)
    found = {key: strictest_cutoff(steps, max_share / len(RULES), risk / tests) for key, steps in by.items()}
    return {key: step for key, step in found.items() if step is not None}


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    ``base_failed`` marks texts under MIN_WORDS words or with more than
    MAX_REPEATED_PERCENT of their words in repeated 3-word windows; ``kept``
    is false for these and for texts beyond a certified cut-off.  A null text
    counts as an empty one and fails.  Rows with null or repeated ids are
    judged by their texts like all others.  Other columns are ignored, and
    ``labels`` may be empty: then only the fixed rules hold.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = stored(text_measures(docs).withColumn("base_failed", failed).withColumn("stratum", _stratum()), "text_measures")
    beyond = F.lit(False)
    for (stratum, rule), step in sorted(certified_cutoffs(measured, labels).items()):
        beyond = beyond | ((F.col("stratum") == stratum) & (_step(rule) >= step))
    kept = F.when(F.col("base_failed"), False).otherwise(~beyond)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with cut-offs from the labels table."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
