"""Heuristic quality rules, recorded as a table of metrics and failure bitmasks.

The texts are scanned once to build the metrics table. Policies and rule ablations are then
evaluated from its bitmasks without rereading them. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import select_id_and_text

# Failure condition for each rule. Append only: a rule's position is its bit in stored bitmasks.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_upper > 30 * word_chars",
    "repeated_lines": "100 * dup_line_chars > 30 * n_chars",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "many_digits": "100 * n_digits > 30 * word_chars",
    "broken_encoding": "100 * n_undecoded > word_chars",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "short_lines": "n_words < 5 * n_lines",
    "too_many_words": "n_words > 100000",
}


def rule_mask(rules: Sequence[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """A document is kept if it fails no ``hard`` rule, and at most ``tolerated`` ``soft`` ones."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        soft_failures = F.bit_count(failed_bits.bitwiseAND(rule_mask(self.soft)))
        passes_hard = failed_bits.bitwiseAND(rule_mask(self.hard)) == 0
        return passes_hard & (soft_failures <= self.tolerated)


BASE = Policy(1, ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    2,
    hard=BASE.hard
    + (
        "many_symbols",
        "shouting",
        "repeated_lines",
        "odd_word_length",
        "broken_encoding",
    ),
    soft=(
        "many_digits",
        "bullet_lines",
        "trailing_off",
        "short_lines",
        "too_many_words",
    ),
    tolerated=1,
)
STRICT = Policy(3, STANDARD.hard + STANDARD.soft)
POLICIES = (BASE, STANDARD, STRICT)


def _slice_from(column: str, start: int) -> Column:
    """Slice an array column from the 1-based index ``start`` to its end."""
    return F.slice(column, start, F.size(column))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Count the ``words`` covered by a trigram that occurs more than once in the text.

    Trigrams are sorted so that duplicates are adjacent, which is O(n log n) for any text length.
    """
    sorted_trigrams = F.col("windows")
    positions = F.col("places")
    padded_trigrams = F.arrays_zip(
        "words", _slice_from("words", 2), _slice_from("words", 3)
    )
    trigrams = F.slice(padded_trigrams, 1, F.greatest(F.size("words") - 2, F.lit(0)))
    hashed = F.transform(
        trigrams, lambda x, i: F.struct(F.xxhash64(x).alias("hash"), i.alias("at"))
    )
    duplicate_pairs = F.zip_with(
        sorted_trigrams,
        _slice_from("windows", 2),
        lambda left, right: F.when(
            left["hash"] == right["hash"], F.array(left["at"], right["at"])
        ),
    )
    # Each repeated trigram contributes three words, minus its overlap with the next repeated one.
    word_counts = F.zip_with(
        positions,
        _slice_from("places", 2),
        lambda pos, next_pos: F.least(next_pos - pos, F.lit(3)),
    )
    return (
        df.withColumn("windows", F.sort_array(hashed))
        .withColumn("places", F.sort_array(F.flatten(F.array_compact(duplicate_pairs))))
        .withColumn("n_repeat_words", _array_sum(word_counts))
    )


def _count_matching_chars(character_class: str) -> Column:
    return F.regexp_count("text", F.lit(character_class))


def _count_matching_lines(pattern: str) -> Column:
    return F.size(F.filter("lines", lambda line: line.rlike(pattern)))


def _total_length(parts: Column | str) -> Column:
    return F.length(F.concat_ws("", parts))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics over its full ``text``, and ``failed_bits``.

    Words are split on ASCII whitespace, and blank lines are skipped. A null text has no words or
    lines, so it fails ``too_few_words``. Null and duplicate ids pass through, and other columns are
    ignored. Materialize the result as a table or checkpoint before applying policies to it.
    """
    tokenized = select_id_and_text(docs).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
            ),
        }
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": _total_length("words"),
        "n_symbols": _count_matching_chars("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_chars": F.length("text"),
        "n_lines": F.size("lines"),
        "dup_line_chars": _total_length("lines")
        - _total_length(F.array_distinct("lines")),
        "n_upper": _count_matching_chars(r"\p{Lu}"),
        "n_digits": _count_matching_chars("[0-9]"),
        "n_undecoded": _count_matching_chars(r"\x{FFFD}"),
        "n_bullet_lines": _count_matching_lines(r"^\s*[-*\x{2022}]\s"),
        "n_ellipsis_lines": _count_matching_lines(r"(?s)^.*+(?<=(\.\.\.|\x{2026})\s?)"),
    }
    bits = (
        F.expr(condition).cast("long") * rule_mask([rule])
        for rule, condition in RULES.items()
    )
    return (
        _with_repeated_word_count(tokenized)
        .select(
            "doc_id",
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )
        .withColumn("failed_bits", sum(bits))
    )


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the policy's ``kept`` flag, ``policy_version`` and ``failed_rules`` to the metrics."""
    failed_rules = (
        F.when(F.getbit("failed_bits", F.lit(bit)) == 1, rule)
        for bit, rule in enumerate(RULES)
    )
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failed_bits")),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed_rules),
        }
    )


def rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Report the impact of disabling or enforcing each rule under each policy.

    ``kept_docs`` pass the policy and ``failing_docs`` fail the rule. ``regained_docs`` and
    ``regained_words`` would be recovered if the rule were disabled, and ``lost_docs`` would be
    dropped if it were hard. ``always_with`` and ``sometimes_with`` are the bitwise AND and OR of
    the failing documents' bitmasks, or null if none fail. Empty input produces no rows.
    """
    failed_bits = F.col("failed_bits")
    doc_count = F.col("docs")
    rules = F.array(*(F.lit(rule) for rule in RULES))
    bits_without_rule = failed_bits.bitwiseAND(
        F.bitwise_not(F.expr("shiftleft(1L, bit)"))
    )
    policy_results = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            policy.keeps(failed_bits).alias("kept"),
            policy.keeps(bits_without_rule).alias("kept_without"),
        )
        for policy in policies
    ]
    passes_policy = F.col("kept")
    fails_rule = bits_without_rule != failed_bits
    is_recovered = ~passes_policy & F.col("kept_without")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return (
        metrics.groupBy("failed_bits")
        .agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select("*", F.posexplode(rules).alias("bit", "rule"))
        .select("*", F.inline(F.array(*policy_results)))
        .groupBy("policy_version", "bit", "rule")
        .agg(
            sum_if(doc_count, passes_policy).alias("kept_docs"),
            sum_if(doc_count, fails_rule).alias("failing_docs"),
            sum_if(doc_count, is_recovered).alias("regained_docs"),
            sum_if(F.col("words"), is_recovered).alias("regained_words"),
            sum_if(doc_count, passes_policy & fails_rule).alias("lost_docs"),
            F.bit_and(F.when(fails_rule, failed_bits)).alias("always_with"),
            F.bit_or(F.when(fails_rule, failed_bits)).alias("sometimes_with"),
        )
    )
