"""Rule-based quality filtering: a table of thresholds compiled into built-in expressions.

The job is one scan, without a shuffle or a Python worker. The kinds of measure follow Rae et al.,
"Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.llm.columns import (
    WORD,
    filter_by_annotation,
    coalesce_text,
    with_struct_fields,
)

# The commonest function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not
    der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als
    de la le et les des en un du une que pour est par qui dans avec sur pas au
    de la que el en y los se del las un por con no su una para es al lo
    """.split())
SYMBOL = "[#*$%&|<>]"
SHORT_LINE_WORDS = 2
REPEAT_WINDOW = 3

# Each ratio that a rule can name, as the two counts that are divided.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "short_line_ratio": ("n_short_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNTS = frozenset(count for pair in RATIOS.values() for count in pair)


@dataclass(frozen=True)
class Rule:
    """Passed when `measure`, one of `COUNTS` or `RATIOS`, is within the bounds or on one."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self) -> None:
        if self.measure not in COUNTS and self.measure not in RATIOS:
            raise ValueError(
                f"Rule {self.name!r} names the unknown measure {self.measure!r}."
            )

    def broken(self) -> Column:
        """Whether a row of counts breaks the rule. A ratio over nothing counts as 0."""
        if self.measure in RATIOS:
            value = F.coalesce(F.try_divide(*RATIOS[self.measure]), F.lit(0.0))
        else:
            value = F.col(self.measure)
        too_low = F.lit(False) if self.at_least is None else value < self.at_least
        too_high = F.lit(False) if self.at_most is None else value > self.at_most
        return too_low | too_high


TOO_SHORT = Rule("too_short", "n_words", at_least=50)
REPETITIVE = Rule("repetitive", "repeat_word_ratio", at_most=0.5)
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("odd_word_length", "mean_word_length", at_least=3, at_most=10),
    Rule("many_symbols", "symbol_ratio", at_most=0.1),
    Rule("few_stop_words", "stop_word_ratio", at_least=0.02),
    Rule("repeated_lines", "dup_line_ratio", at_most=0.5),
    Rule("mostly_short_lines", "short_line_ratio", at_most=0.8),
    Rule("mostly_bullets", "bullet_line_ratio", at_most=0.9),
    Rule("many_ellipses", "ellipsis_line_ratio", at_most=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is evaluated once however often and wherever `body` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another item has too. Items must sort by their key first."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(item) == key(F.get(ordered, i - 1)))
            | (key(item) == key(F.get(ordered, i + 1))),
        )

    return _let(F.sort_array(items), beside_an_equal)


def _repeat_word_count(words: Column) -> Column:
    """How many words lie in a window that occurs more than once, in O(n log n).

    Sorting one long per window, its hash above its position, rules out most windows cheaply. The
    remaining ones are compared by their words, so a hash collision cannot change the count.
    """

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def packed(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), 32) + start

    def spelled_out(entry: Column) -> Column:
        start = entry.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    suspects = _duplicate_items(
        F.transform(starts, packed), lambda entry: F.shiftright(entry, 32)
    )
    repeats = _duplicate_items(
        F.transform(suspects, spelled_out), lambda entry: entry["words"]
    )
    covered = F.transform(
        repeats,
        lambda entry: F.sequence(entry["start"], entry["start"] + REPEAT_WINDOW - 1),
    )
    count = F.size(F.array_distinct(F.flatten(covered)))
    return F.when(F.size(words) > REPEAT_WINDOW, count).otherwise(0)


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    """A struct with all of `COUNTS`."""

    def of(words: Column, lines: Column) -> Column:
        def lines_like(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        def trails_off(line: Column) -> Column:
            return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(3)).rlike(r"\.\.\.|…\z")

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeat_word_count(words),
            "n_stop_words": F.size(
                F.filter(words, lambda w: F.lower(w).isin(sorted(stop_words)))
            ),
            "n_lines": F.size(lines),
            "n_short_lines": lines_like(
                rf"\A\s*+(?:\S++\s*+){{1,{SHORT_LINE_WORDS}}}\z"
            ),
            "n_bullet_lines": lines_like(r"\A\s*+[-*•‣◦▪]\s"),
            "n_ellipsis_lines": F.size(F.filter(lines, trails_off)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        all_words, lambda words: _let(worded_lines, lambda lines: of(words, lines))
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNTS` of each text, the names of its `failed_rules`, and whether it is `kept`.

    Words are split at ASCII white space and lines at line feeds; only lines with a word count.
    `stop_words` are in lower case. Give your own for languages that the default does not cover.

    A null or empty text has all counts 0, which the default rules reject. Texts of any length are
    read whole. Each row is judged alone, so repeated rows stay repeated and no rows give no rows.
    Other columns pass through, null or not, except that those named like a result are replaced.
    """
    verdicts = [F.when(rule.broken(), rule.name) for rule in rules]
    failed = F.array_compact(F.array(*verdicts).cast("array<string>"))
    counted = with_struct_fields(docs, _counts(coalesce_text(), stop_words))
    return counted.withColumns({"failed_rules": failed, "kept": F.size(failed) == 0})


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that `apply_quality_rules` keeps, with exactly their own columns."""
    judge = partial(apply_quality_rules, rules=rules, stop_words=stop_words)
    return filter_by_annotation(docs, judge, F.col("kept"))
