"""Heuristic quality rules: a table of thresholds compiled into a single Spark expression.

All metrics are computed per row with built-in functions, so the plan is a scan and a projection,
with no shuffle or Python worker. The rule types follow Rae et al., "Scaling Language Models".
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.sql import let, quote
from daybook.llm.frames import unused_column_name
from daybook.llm.stop_words import STOP_WORDS

_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds that the named count or ratio must satisfy for a document to pass."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


DEFAULT_RULES = (
    Rule("n_words", at_least=50),
    Rule("repeat_word_ratio", at_most=0.5),
    Rule("mean_word_length", at_least=2.5, at_most=12),
    Rule("symbol_ratio", at_most=0.2),
    Rule("letter_word_ratio", at_least=0.7),
    Rule("capital_word_ratio", at_most=0.5),
    Rule("stop_word_ratio", at_least=0.06),
    Rule("dup_line_ratio", at_most=0.5),
    Rule("bullet_line_ratio", at_most=0.9),
    Rule("ellipsis_line_ratio", at_most=0.5),
)

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "capital_word_ratio": ("n_capital_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Iterable[str] | None = None,
) -> DataFrame:
    """Add or replace the counts for the full ``text``, ``failed_rules`` (measure names) and ``kept`` (no rule failed).

    Words are split on ASCII whitespace. Lines are split on line feeds, and blank lines are ignored.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once. ``stop_words``
    defaults to English, German, French and Spanish; corpora in other languages need their own list.

    Null text is treated as empty, so its counts are 0. A ratio with a zero denominator is also 0. All rows,
    including duplicates, and all other columns are preserved. Empty input returns no rows. Task memory scales
    with the longest text.
    """
    temp_col = unused_column_name(docs)
    evaluated = docs.withColumn(temp_col, compile_rules(rules, stop_words))
    fields = evaluated.schema[temp_col].dataType.names
    columns = {name: F.col(temp_col)[name] for name in fields} | {
        "kept": F.size(F.col(temp_col)["failed_rules"]) == 0
    }
    return evaluated.withColumns(columns).drop(temp_col)


def compile_rules(
    rules: Sequence[Rule], stop_words: Iterable[str] | None = None
) -> Column:
    """Compile ``rules`` into one expression over ``text`` that returns a struct of all counts and ``failed_rules``."""
    counts = _count_exprs(
        chain(*STOP_WORDS.values()) if stop_words is None else stop_words
    )
    measures = {name: f"counts.{name}" for name in counts} | {
        name: f"coalesce(try_divide(counts.{numer}, counts.{denom}), 0)"
        for name, (numer, denom) in RATIOS.items()
    }
    unknown = [rule.measure for rule in rules if rule.measure not in measures]
    if unknown:
        raise ValueError(f"unknown measures {unknown}; choose from {list(measures)}")
    failure_exprs = [
        f"if({_rule_predicate_sql(rule, measures[rule.measure])}, NULL, {quote(rule.measure)})"
        for rule in rules
    ]
    failed_rules_sql = f"array_compact(array({', '.join([*failure_exprs, 'string(NULL)'])})) AS failed_rules"
    counts_sql = f"struct({', '.join(f'bigint({count}) AS {name}' for name, count in counts.items())})"
    return F.expr(
        let(
            f"struct({', '.join(f'counts.{name} AS {name}' for name in counts)}, {failed_rules_sql})",
            content="make_valid_utf8(coalesce(string(text), ''))",
            words=f"array_remove(split(content, {quote(f'[{_SPACE}]')}), '')",
            unusual="filter(words, word -> word < 'a' OR word >= '{')",
            lines=f"filter(split(content, '\\n'), line -> line RLIKE {quote(f'[^{_SPACE}]')})",
            counts=counts_sql,
        )
    )


def _count_exprs(stop_words: Iterable[str]) -> dict[str, str]:
    """Build SQL for each count from ``content``, ``lines``, ``words`` and ``unusual`` (words not starting with a-z)."""
    variants = sorted(
        {
            form + suffix
            for word in stop_words
            for form in (word, word.title())
            for suffix in ("", ",", ".")
        }
    )
    is_stop_word = f"item IN ({', '.join(map(quote, ['', *variants]))})"
    return {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(content, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words_sql(),
        "n_letter_words": "size(words) - size(unusual) + "
        + _count_matches_sql("unusual", r"\p{L}"),
        "n_capital_words": _count_matches_sql("unusual", r"^\p{Lu}{2}\P{Ll}*+$"),
        "n_stop_words": f"size(filter(words, item -> {is_stop_word}))",
        "n_lines": "size(lines)",
        "n_bullet_lines": _count_matches_sql("lines", r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": _count_matches_sql("lines", r"(\.\.\.|…)\s*+$"),
    }


def _repeated_words_sql() -> str:
    """Build SQL that counts the words in repeated trigrams, sorting to find duplicates in O(n log n), not O(n^2).

    Each trigram is first encoded as a bigint, with its hash in the high bits and its position in the low bits.
    Only trigrams that share a hash are materialised as strings.
    """
    encoded_trigram = "shiftleft(bigint(hash(words[place], words[place + 1], words[place + 2])), 31) + place"
    shares_hash = " OR ".join(
        f"shiftright(number ^ get(sorted, rank {sign} 1), 31) = 0" for sign in "-+"
    )
    trigram_struct = (
        "struct(array_join(slice(words, place + 1, 3), ' ') AS words, place AS place)"
    )
    count_sql = let(
        "size(array_distinct(flatten(transform(repeated, run -> sequence(run.place, run.place + 2)))))",
        sorted=f"sort_array(transform(sequence(0, size(words) - 3), place -> {encoded_trigram}))",
        places=f"transform(filter(sorted, (number, rank) -> {shares_hash}), number -> int(number & {2**31 - 1}))",
        runs=f"sort_array(transform(places, place -> {trigram_struct}))",
        repeated="filter(runs, (run, rank) -> run.words IN (get(runs, rank - 1).words, get(runs, rank + 1).words))",
    )
    return f"if(size(words) < 4, 0, {count_sql})"


def _count_matches_sql(array_sql: str, pattern: str) -> str:
    return f"size(filter({array_sql}, item -> item RLIKE {quote(pattern)}))"


def _rule_predicate_sql(rule: Rule, measure: str) -> str:
    bounds = ((">=", rule.at_least), ("<=", rule.at_most))
    return (
        " AND ".join(
            f"{measure} {op} double('{bound}')"
            for op, bound in bounds
            if bound is not None
        )
        or "true"
    )
