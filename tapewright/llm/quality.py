"""Rule-based quality filtering: metrics are computed once, and policies read a failure bitmask.

All logic uses native Spark expressions; no Python runs on the executors.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tapewright.llm.tables import split_on_whitespace, select_id_and_text

_WINDOW = 8


class Rule(NamedTuple):
    """A quality rule, where `fails_when` is a SQL predicate over the metrics.

    A rule's `bit` must not change, because stored results depend on it.
    """

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "few_words", "n_words < 20"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(5, "few_letters", "100 * n_letters < 60 * word_chars"),
    Rule(6, "shouting", "100 * n_capitals > 50 * n_letters"),
)


class Policy(NamedTuple):
    """A versioned rule set. A document is kept unless it fails one of the `enforced` rules."""

    version: str
    enforced: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        bit_by_name = {rule.name: rule.bit for rule in rules}
        return sum(1 << bit_by_name[name] for name in set(self.enforced))

    def keeps(self, rules: Sequence[Rule] = RULES) -> Column:
        """Return a predicate that is true for rule result rows passing this policy."""
        return col("failures").bitwiseAND(self.mask(rules)) == 0


BASE_POLICY = Policy("v1", ("few_words", "repeated_windows"))
CURRENT_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.enforced,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
    ),
)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and quality metrics for each full text, splitting words on ASCII whitespace.

    - `n_words`, `word_chars`: word count and total code points in words. Code points are further
      counted as `n_letters` (including combining marks), `n_capitals` and `n_symbols` (`#*$%&|<>`).
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text.

    Returns one row per input row, including null or duplicate ids. All metrics are 0 for null or
    empty text. Other columns are ignored. Runs in O(n log n) time in the text length.
    """
    # Regexes dominate the cost, so only one scans the full text. The others scan just the few
    # characters it extracts: those that are neither whitespace nor a-z.
    non_lowercase_runs = regexp_extract_all("text", lit(r"[^a-z\x20\t-\r]+"), 0)
    parsed_df = select_id_and_text(documents).select(
        "*",
        split_on_whitespace("text").alias("pieces"),
        concat_ws("", non_lowercase_runs).alias("unusual"),
        F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    word_hashes = transform(array_remove("pieces", ""), lambda word: xxhash64(word))
    parsed_df = parsed_df.withColumns(
        {"words": word_hashes, "word_chars": F.length("text") - (size("pieces") - 1)}
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": col("word_chars"),
        "n_symbols": regexp_count("unusual", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_letters": col("word_chars") - regexp_count("unusual", lit(r"[^\p{L}\p{M}]")),
        "n_capitals": regexp_count("unusual", lit(r"\p{Lu}")),
    }
    return parsed_df.select(
        "doc_id", *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def write_rule_results(
    documents: DataFrame, path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write `compute_quality_metrics` output and a per-rule `failures` bitmask to a new `path`."""
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) != len(rules):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62.")
    failure_bits = (
        shiftleft(expr(rule.fails_when).cast("long"), rule.bit) for rule in rules
    )
    failure_mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), failure_bits, lit(0).cast("long")
    )
    results_df = compute_quality_metrics(documents).withColumn("failures", failure_mask)
    results_df.write.parquet(path)
    return documents.sparkSession.read.schema(results_df.schema).parquet(path)


def apply_policy(
    results_df: DataFrame,
    policy: Policy = CURRENT_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add the policy's `kept` flag and its `policy_version` to the rule results."""
    policy_columns = {
        "kept": policy.keeps(rules),
        "policy_version": lit(policy.version),
    }
    return results_df.withColumns(policy_columns)


def compute_rule_ablations(
    results_df: DataFrame,
    policies: Sequence[Policy] = (BASE_POLICY, CURRENT_POLICY),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Compute each rule's impact under each policy from document counts per failure bitmask.

    Returns one row per `policy_version` and `rule`, with an `enforced` flag and the number of
    documents `failing` the rule, `kept` by the policy, and kept if only this rule were toggled
    (`kept_if_toggled`). `fails_with` is a bitmask of the other rules whose failures co-occur with
    this one. Empty input produces no rows.
    """
    policy_rule_pairs = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            lit(policy.mask(rules)).cast("long").alias("mask"),
            lit(1 << rule.bit).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in rules
    ]
    failure_counts_df = results_df.groupBy("failures").agg(count("*").alias("n"))
    return (
        failure_counts_df.select("*", inline(array(*policy_rule_pairs)))
        .groupBy("policy_version", "rule", expr("mask & bit != 0").alias("enforced"))
        .agg(
            expr("sum(if(failures & bit != 0, n, 0))").alias("failing"),
            expr("sum(if(failures & mask = 0, n, 0))").alias("kept"),
            expr("sum(if(failures & (mask ^ bit) = 0, n, 0))").alias("kept_if_toggled"),
            expr("bit_or(if(failures & bit != 0, failures ^ bit, 0))").alias(
                "fails_with"
            ),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    windows = F.slice(
        reduce(_double_window_hashes, (1, 2, 4), words), 1, size(words) - (_WINDOW - 1)
    )

    def compute_duplicate_coverage(hashes: Column) -> Column:
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            _bind_once(_duplicate_positions(hashes), _count_covered_words),
        ).otherwise(0)

    return when(
        size(words) > _WINDOW, _bind_once(windows, compute_duplicate_coverage)
    ).otherwise(0)


def _double_window_hashes(windows: Column, length: int) -> Column:
    """Combine the hashes of `length`-word windows into hashes of windows twice as long."""

    def combine_adjacent(hashes: Column) -> Column:
        next_hashes = F.slice(hashes, length + 1, size(hashes))
        return zip_with(
            hashes, next_hashes, lambda a, b: a.bitwiseXOR(shiftleft(b, length))
        )

    return _bind_once(windows, combine_adjacent)


def _duplicate_positions(values: Column) -> Column:
    """Return the positions of all values that occur more than once, in ascending order."""

    def select_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (get(sorted_entries, i - 1)["value"] == entry["value"])
            | (get(sorted_entries, i + 1)["value"] == entry["value"]),
        )

    entries = transform(
        values, lambda value, pos: struct(value.alias("value"), pos.alias("at"))
    )
    return sort_array(_bind_once(sort_array(entries), select_duplicates)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted `starts`, counting overlaps only once."""
    increments = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, increment: acc + increment)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inlined in a lambda, it would run per element."""
    return transform(array(value), func)[0]
