"""Quality rules kept as a ledger of failure bits, judged by versioned policies.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so a change of policy, or an ablation that asks
what a rule is worth, reads the ledger and never the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signet.llm.expressions import let, positions, words

#: Rules by name, each with its bit, and the SQL condition under which it fails.
RULES: dict[str, tuple[int, str]] = {
    "few_words": (0, "n_words < 50"),
    "repeated_windows": (1, "100 * n_repeat_words > 50 * n_words"),
    "many_symbols": (2, "100 * n_symbols > 20 * word_chars"),
    "repeated_lines": (3, "100 * n_dup_lines > 50 * n_lines"),
    "short_words": (4, "word_chars < 2 * n_words"),
    "long_words": (5, "word_chars > 25 * n_words"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


@dataclass(frozen=True)
class Policy:
    """A version's name and the rules whose failure rejects a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULES[name][0] for name in self.rules)


BASE = Policy("base", ("few_words", "repeated_windows"))
STANDARD = Policy("standard", tuple(RULES))


def repeated_words(parts: Column, size: int = 3) -> Column:
    """How many words lie in windows of ``size`` words that a text holds twice or more.

    Each window's hash and place share one number, so sorting numbers brings
    equal windows together. A place takes as many low bits as the text needs.
    """

    def count(w: Column) -> Column:
        bits = F.ceil(F.log2(F.size(w) + 1)).cast("int")
        shift = lambda value: F.call_function("shiftleft", value, bits)
        high = lambda value: F.call_function("shiftright", value, bits)
        keyed = F.sort_array(F.transform(
            positions(0, F.size(w) - size),
            lambda i: shift(F.xxhash64(*(F.get(w, i + k) for k in range(size)))).bitwiseOR(i.cast("bigint")),
        ))
        low = shift(F.lit(1).cast("bigint")) - 1
        repeats = let(keyed, lambda s: F.filter(s, lambda x, k: (
            (high(x) == high(F.get(s, k + 1))) | (high(x) == high(F.get(s, k - 1)))
        )))
        covered = F.sequence(F.lit(0).cast("bigint"), F.lit(size - 1).cast("bigint"))
        return let(repeats, lambda r: F.size(F.array_distinct(F.flatten(
            F.transform(covered, lambda k: F.transform(r, lambda x: x.bitwiseAND(low) + k))
        ))))

    return let(parts, count).cast("bigint")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with each text's measurements and ``failed_rules``, one bit per rule.

    Adds :data:`MEASURES` and ``failed_rules``, replacing columns so named;
    other columns stay. A null or empty text has no words and fails for that.
    Rows are judged one by one, so repeated rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    has_word = r"[^\x20\x09-\x0D]"
    measured = docs.drop(*MEASURES, "failed_rules").withColumn(
        "failed_rules",
        let(words(F.col("text")), lambda w: let(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(has_word)),
            lambda lines: F.struct(
                F.size(w).cast("bigint").alias("n_words"),
                F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", "")))
                .cast("bigint").alias("n_symbols"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
                repeated_words(w).alias("n_repeat_words"),
                F.size(lines).cast("bigint").alias("n_lines"),
            ))),
    )
    measured = measured.select("*", *(F.col(f"failed_rules.{m}") for m in MEASURES))
    bits = [F.when(F.expr(failed), F.lit(1 << bit)).otherwise(0) for bit, failed in RULES.values()]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failed_rules", total.cast("bigint"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """What each rule of a policy is worth: ``rule, n_failed, n_only``.

    ``n_only`` counts the documents that dropping the rule would bring back.
    The ledger is first summed by its failure bits, of which there are few.
    """
    mask = F.lit(policy.mask)
    sums = ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(
        F.struct(F.lit(name).alias("rule"), F.lit(1 << RULES[name][0]).cast("bigint").alias("bit"))
        for name in policy.rules
    ))).alias("r")
    each = sums.select("bits", "n", rules)
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"),
    )


def quality_report(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """One row per document: its measurements and both verdicts."""
    return rule_ledger(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"),
        (passes(BASE) & passes(policy)).alias("kept"),
        "failed_rules",
    )
