"""Threshold-based quality rules, compiled into a single projection of built-in expressions."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.support.columns import (
    NON_WHITESPACE_PATTERN,
    let,
    text_or_empty,
    split_on_whitespace,
)

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as by be this are have not",
    "fr": "de la le et les des en un une du que qui dans pour par sur au avec est pas",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "es": "de la que el en y a los del se las por un para con no una su al es",
}
SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_ALPHA_WORD_PATTERN = r"(?<!\S)[^\s\p{L}]++(?!\S)"
BULLETS = ("-", "*", "•", "‣", "◦", "▪")
ELLIPSES = ("...", "…")


class Rule(NamedTuple):
    """Inclusive bounds on a count or on its ratio to another count."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


# Based on the web-text filters in Rae et al., "Scaling Language Models", 2021, appendix A.
DEFAULT_RULES = (
    Rule("length", "n_words", least=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", most=0.5),
    Rule("word_length", "word_chars", per="n_words", least=3, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("letterless_words", "n_letterless_words", per="n_words", most=0.2),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Iterable[str] | None = None,
) -> DataFrame:
    """Add text statistics, the names of any `failed_rules`, and `kept` (true if no rule fails).

    Text is split into words on ASCII whitespace, and blank lines are ignored. The statistics are
    `n_words`, `word_chars` (code points), `n_symbols`, `n_letterless_words`, `n_stop_words`,
    `n_repeat_words` (words covered by a repeated word trigram), `n_lines`, `n_dup_lines`
    (duplicates of an earlier line), `n_bullet_lines` and `n_ellipsis_lines`.

    Each row is evaluated independently on its full text, without a shuffle, so ids, duplicate rows
    and empty input need no special handling. Null text is treated as empty. A ratio with a zero
    denominator never fails a rule. Existing columns are preserved unless a new column has the same
    name.
    """
    if stop_words is None:
        stop_words = " ".join(STOP_WORDS.values()).split()
    stats = _compute_text_stats(text_or_empty(), sorted(set(stop_words)))
    result = let(stats, lambda bound_stats: _with_rule_results(bound_stats, rules))
    result_cols = docs.select(result.alias("verdict")).select("verdict.*").columns
    # The inline generator evaluates the struct once and stops later filters from recomputing it.
    return docs.drop(*result_cols).select("*", F.inline(F.array(result)))


def filter_quality(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return the rows of `docs` that pass every `judge_quality` rule, with columns unchanged."""
    evaluated = judge_quality(docs.select(F.struct("*").alias("row"), "text"), rules)
    return evaluated.where("kept").select("row.*")


def _with_rule_results(stats: Column, rules: Sequence[Rule]) -> Column:
    violations = (F.when(_violates_rule(stats, rule), rule.name) for rule in rules)
    failed = F.array_compact(F.array(*violations).cast("array<string>"))
    return stats.withField("failed_rules", failed).withField(
        "kept", F.size(failed) == 0
    )


def _violates_rule(stats: Column, rule: Rule) -> Column:
    value = F.try_divide(stats[rule.count], stats[rule.per] if rule.per else F.lit(1))
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def _compute_text_stats(text: Column, stop_words: list[str]) -> Column:
    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_letterless_words": F.regexp_count(text, F.lit(NON_ALPHA_WORD_PATTERN)),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_words))),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(lines, _starts_with_bullet)),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return let(
        split_on_whitespace(text),
        lambda words: let(lines, lambda bound_lines: build_stats(words, bound_lines)),
    )


def _starts_with_bullet(line: Column) -> Column:
    return F.substring(F.ltrim(line), 1, 1).isin(*BULLETS)


def _ends_with_ellipsis(line: Column) -> Column:
    return F.exists(
        F.lit(list(ELLIPSES)), lambda suffix: F.rtrim(line).endswith(suffix)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated word trigram, in O(n log n) time.

    A fast integer sort finds trigrams with duplicate hashes. Only those candidates are then sorted
    by their words, which rules out hash collisions and makes the count exact.
    """

    def trigram_at(start: Column) -> Column:
        return F.slice(words, start, 3)

    starts = F.sequence(F.lit(1), F.size(words) - 2)
    packed_hashes = F.transform(
        starts, lambda pos: F.shiftleft(F.xxhash64(trigram_at(pos)), 32) + pos
    )
    candidates = F.transform(
        _keep_duplicates(packed_hashes, lambda packed: F.shiftright(packed, 32)),
        lambda packed: packed.bitwiseAND(2**31 - 1).cast("int"),
    )
    trigrams = F.transform(
        candidates,
        lambda pos: F.struct(trigram_at(pos).alias("words"), pos.alias("at")),
    )
    duplicates = _keep_duplicates(trigrams, lambda x: x["words"])
    covered = F.flatten(
        F.transform(duplicates, lambda x: F.sequence(x["at"], x["at"] + 2))
    )
    return F.when(F.size(words) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def _keep_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Values must sort by that key first."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i + 1)))
            | (key(value) == key(F.get(sorted_values, i - 1))),
        )

    return let(F.sort_array(values), filter_adjacent_duplicates)
