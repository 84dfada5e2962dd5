"""Quality rules as a bitmask ledger: every rule is evaluated once per document, its failure kept as one
bit beside the measurements, and policies are masks over those bits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaycast.llm.tables import table

#: Rule name and SQL condition of failing it, over the measurements. A rule's bit is its place here;
#: new rules go to the end, so stored ledgers keep their meaning.
RULES = [
    ("too_few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_lines > 3 and 2 * n_dup_lines > n_lines"),
    ("word_length", "word_chars < 3 * n_words or word_chars > 12 * n_words"),
    ("capitals", "2 * n_capital_words > n_words"),
    ("exclamation", "5 * n_marks > n_words"),
]
#: Up to so many distinct windows that come again, they are looked up one by one.
_FEW = 24
BITS = {name: 1 << i for i, (name, _) in enumerate(RULES)}
BASE = BITS["too_few_words"] | BITS["repeated_words"]
#: Masks of the rules that count, by policy version.
POLICIES = {"v1": BASE, "v2": sum(BITS.values())}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that rules use to every row of ``docs``, all over the whole text.

    Words are runs without ASCII white space; a null text has none. ``n_repeat_words`` counts the words
    inside three-word windows that occur twice or more in the text. Columns of the input with the
    name of a measurement are replaced.
    """
    steps = [
        {"_t": F.coalesce(F.col(text).cast("string"), F.lit(""))},
        {"_words": F.expr(r"filter(split(translate(_t, '\t\n\u000B\u000C\r', '     '), ' '), w -> w != '')"),
         "_lines": F.expr(rf"filter(split(_t, '\n'), l -> l rlike r'[^\x20\x09-\x0D]')")},
        {"n_words": F.size("_words").cast("long"), "n_lines": F.size("_lines").cast("long"),
         "word_chars": F.expr("aggregate(_words, 0L, (s, w) -> s + length(w))"),
         "n_symbols": F.expr("length(_t) - length(translate(_t, '#*$%&|<>', ''))").cast("long"),
         "n_marks": F.expr("length(_t) - length(replace(_t, '!', ''))").cast("long"),
         "n_capital_words": F.expr("size(filter(_words, w -> length(w) > 1 and w = upper(w) and w != lower(w)))").cast("long"),
         "n_dup_lines": F.expr("size(_lines) - size(array_distinct(_lines))").cast("long"),
         "_grams": F.expr("transform(if(size(_words) < 3, array(), sequence(0, size(_words) - 3)), "
                          "i -> xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)))")},
        {"_sorted": F.sort_array("_grams")},
        {"_again": F.expr("array_distinct(filter(_sorted, (g, i) -> g = get(_sorted, i - 1)))")},
        # Where windows that come again start. With many of them, sorting beats looking each window up.
        {"_twice": F.expr(f"CASE WHEN size(_again) = 0 THEN array() WHEN size(_again) <= {_FEW} "
                          "THEN filter(sequence(0, size(_grams) - 1), i -> array_contains(_again, get(_grams, i))) "
                          "ELSE sort_array(flatten(transform(array(sort_array(transform(_grams, (g, i) -> struct(g as h, i as at)))), "
                          "s -> transform(filter(s, (g, i) -> g.h = get(s, i - 1).h or g.h = get(s, i + 1).h), g -> g.at)))) END")},
        # The row number, always true here, keeps later filters above the measurements. Pushed below them,
        # a filter would hold, and compute, every step again for each use of it.
        {"n_repeat_words": F.when(F.monotonically_increasing_id() >= 0, F.expr(
            "aggregate(_twice, struct(0L as n, -3 as last), "
            "(s, at) -> struct(s.n + least(3, at - s.last) as n, at as last), s -> s.n)"))},
    ]
    kept = [c for c in docs.columns if c not in {k for step in steps for k in step}]
    out = docs.select(*kept, *([text] if text not in kept else []))
    for step in steps:
        out = out.withColumns(step)
    return out.drop("_t", "_words", "_lines", "_grams", "_sorted", "_again", "_twice")


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its measurements and ``failed``: the bits of the rules that each text fails."""
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, fails) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs, text).withColumn("failed", failed)


def passes(mask: int):
    """Condition over a ledger: no rule of the mask failed."""
    return F.col("failed").bitwiseAND(F.lit(mask)) == 0


def ablations(ledger: DataFrame, mask: int) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and those it alone rejects, which the
    policy would keep without it. Works on one count per failure pattern. Returns a row per rule of
    the mask, also over an empty ledger."""
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    used = [(name, bit) for name, bit in BITS.items() if bit & mask]
    sums = patterns.agg(*[F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).alias(f"{kind}_{name}")
                          for name, bit in used for kind, cond in (
                              ("fails", F.col("failed").bitwiseAND(F.lit(bit)) != 0), ("alone", F.col("failed") == bit))])
    return sums.select(F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"fails_{name}").alias("n_failed"),
                                                    F.col(f"alone_{name}").alias("n_rejected_alone")) for name, _ in used])).alias("r")).select("r.*")


def document_quality(spark: SparkSession, root: str, policy: str = "v2") -> DataFrame:
    """Measurements, failed rules and the verdict of a policy for every document."""
    return rule_ledger(table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", *MEASURES, (~passes(BASE)).alias("base_failed"), passes(BASE | POLICIES[policy]).alias("kept"), "failed")
