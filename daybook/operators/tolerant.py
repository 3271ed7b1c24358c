"""Tolerant metric extraction for free-form wording that the strict patterns miss or misread.

Each note is tokenised, and the token kinds are concatenated into a "shape" string in which regexes tag
plans, questions and negations. Each number is then bound to a nearby metric that matches its unit and
magnitude. Unlike strict extraction, this accepts slang, typos, ranges, spelled-out numbers, clock time
spans and either word order. It skips implausible amounts and unrelated numbers, and aggregates repeated
mentions of a metric. All processing is row-local.

Spark interprets lambdas and copies each value they return. To limit that cost, tokens store their metric
and unit as integer indexes, and rarely needed steps are guarded by a cheap check.
"""

import json
import re
import zlib
from collections.abc import Iterable, Mapping
from itertools import batched, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.columns import METRICS, PLAUSIBLE_MAXIMUM, SUMMED_IN_NOTE
from daybook.functions import clock, numbers, slang
from daybook.functions.matching import any_of, contains_any
from daybook.functions.sql import let, quote
from daybook.functions.text import (
    ASCII_DIGITS,
    THAI_CHARACTER,
    THAI_DIGITS,
    lower_and_translate,
)
from daybook.functions.vocabulary import DEFAULT_VOCABULARY, DECIMAL, Vocabulary
from daybook.operators.notes import with_date

_FULLWIDTH_DIGITS = "０１２３４５６７８９"

# Normalise Thai vowels typed as two characters, a unit followed by "one", durations in clock format, and commas that
# introduce actual events. Each rule is (regex, replacement, cues), where every match contains at least one cue.
_SPELLING_RULES = (
    ("ํ([่-๋]?)า", "$1ำ", ["ํ"]),
    ("เเ", "แ", ["เเ"]),
    (
        "(แก้ว|ถ้วย|ขวด|กระป๋อง|ชั่วโมง)(?:นึง|เดียว|หนึ่ง(?![ก-ไ]))",
        " 1$1",
        ["นึ", "เดียว"],
    ),
    ("([0-9]):([0-5][0-9]) ?(?:h(?:ou)?rs?|h|ชม|ชั่วโมง)(?![a-z])", "$1h$2,", [":"]),
    (
        ",(?= ?(?:i |only |just )*+(?:actual|today|so far|slept|ran |drank|ate |had |got |did|walked|วันนี้))",
        " but ",
        [","],
    ),
)

_WORD = r"[a-z][\p{IsLatin}\p{No}]*"
# Times of day, dates, ratings such as 7/10, and relative times such as "2 days ago".
_NON_QUANTITY_PATTERN = r"[0-9]++(?::[0-9]{2}|-[0-9]{2}-[0-9]{2}|/(?:5|100?)(?![0-9])|[0-9.]*+ ?[a-z]++ ago(?![a-z]))"
_TOKEN_INFO_DDL = "struct<kind string, metric int, unit int, number double>"
_METRIC_INDEX = {metric: index for index, metric in enumerate(METRICS)}

# Shape rewrite rules, applied in order. ``functions.slang`` defines the token kinds, except s (clock time span) and
# y (unknown Thai). Each rule preserves the shape's length, and \G continues a match across consecutive tokens.
# The rules introduce x and O (ignored), k (negated), + (and a half) and m (minutes).
_WORD_RULES = (
    # Ignore a verb or number before an unknown plural. An unrelated object also ends a verb's scope.
    (r"V(?=_*+z)|[#n](?=z)", "O"),
    (r"(V[_a]*+)w", "$1O"),
    (r"V", "K"),
    # The object of a preposition gives a place or time, so it does not start a new subject.
    (r"(p[_at]*+)[wyz]", "$1p"),
)
# Every clause rule requires at least one of these token kinds.
_CLAUSE_KINDS = "[sWFb?N]"
_CLAUSE_RULES = (
    # Drop a clock time span next to an explicit duration to avoid double counting.
    (
        r"([#n][uH][_,]*+)sH(?!_*+[KT](?!_*+[#n]))|sH(?=[_,]*+[#n][uH](?!_*+[KT](?!_*+[#n])))",
        "$1__",
    ),
    # An achieved goal is not an intention. A goal with only an amount refers to the preceding habit.
    (r"(A_*+[KU]?)W|W(?=A)", "$1_"),
    (r"W([_t]*+)[#n](?=[uH]?[KUT]_*+[#n])", "x$1x"),
    # A comma ends an intention that does not introduce a list of habits with amounts, or is an aside in a report.
    (
        r"([WF](?:(?<=[wz]__?.)|(?![WF_t]{0,9}+,))(?!(?=[^,;/]{0,30}?[KUT])[^,;/]{0,30}?[#nas])[^,;/]{0,30}+),",
        "$1;",
    ),
    (r"((?:\G|(?<=[;/]))[^;/WF#ns]*+[#ns][^;/WF]*+W(?![_t]*+,)[^,;/F]*+),", "$1;"),
    # Mask other intentions, and questions from their question word, up to a "but" or the end of the sentence.
    (r"[WF]|Q(?=[^;/?]{0,99}+\?)|\G(?!^)(?<!\?)[^;/b]", "x"),
    (r"b", ","),
    # If a question has no question word, mask only its last statement.
    (r"[KUT](?=(?:[^KUT;/?,&]*+(?<=[#n])U)?[^KUT;/?]*+\?)|\G(?!^)[^;/?]", "x"),
    # "Not much sleep", "didn't sleep well" and "no coffee, only one cup" do not negate the habit.
    (r"N(?=[_v]*+(?:d|[KU]++(?:[_v]*+d|,?o[_v]*+[#nah])))", "_"),
    # Negation extends over a list, up to a habit with an amount. It crosses commas only if the list ends with "or".
    (
        r"(N[_vau~]*+|\G(?!^)(?:[|&][_a]*+|,(?=[KU_a,]*+\|)[|_a]*+)?(?!.[_v]*+[#n]))[KU]",
        "$1k",
    ),
)
_NUMBER_RULES = (
    # A number word followed by an unknown word is part of that word. An article is a quantity only before a unit.
    (r"n(?=[wy])|a(?![uUH])", "_"),
    (r"(?<=[#n])h|(?<=[#na][uUH])h(?![uUH])", "+"),
    (r"(?<=#H)#(?=[,&;/?KT]|U#|$)", "m"),
)
_SKIPPED_KINDS = "_vdotAQ+m"
_SEPARATOR_KINDS = "|,&/"
_TERMINATOR_KINDS = ";?x"

# A unitless number next to its keyword is accepted as a step count at or above this minimum, or for these metrics.
_MIN_STEP_COUNT = 100
_UNIT_OPTIONAL_METRICS = ("sleep_hours", "coffee_cups", "alcohol_units")

# Maximum token distance from a keyword to a later number, and maximum ratio of a range's end to its start.
_MAX_KEYWORD_DISTANCE = 6
_MAX_RANGE_SPREAD = 3

# Lookahead from a number: its unit, a keyword, and the two positions where that keyword may have its own number.
_MAX_PHRASE_DISTANCE = 4

_INITIALS_IN_RANGE = 7


def extract_tolerant_metrics(
    notes_df: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return one row per distinct note with its date and the eight metrics. The text is dropped before the shuffle."""
    return (
        with_tolerant_metrics(with_date(notes_df), vocabulary)
        .select("note_id", "user_id", "date", *METRICS)
        .distinct()
    )


def with_tolerant_metrics(
    notes_df: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Add the metrics parsed from ``note``, with the same defaults as strict extraction. Supports streaming."""
    text = lower_and_translate(
        F.coalesce("note", F.lit("")),
        f"{THAI_DIGITS}{_FULLWIDTH_DIGITS}’",
        f"{ASCII_DIGITS * 2}'",
    )
    lexicon = slang.build_lexicon(vocabulary)
    unit_regex = _build_prefix_regex(
        sorted(word for word, entry in lexicon.items() if entry.worth)
    )
    span_rule = (
        clock.span_regex(unit_regex),
        f" {clock.MARKED_SPAN} h ",
        clock.SPAN_CUES,
    )
    text_df = notes_df.withColumn("text", text)
    for pattern, replacement, cues in (*_SPELLING_RULES, span_rule):
        rewrite_sql = f"if({contains_any('text', cues)}, {_apply_rewrite_rules('text', [(pattern, replacement)])}, text)"
        text_df = text_df.withColumn("text", F.expr(rewrite_sql))
    tokens_by_word, unit_factors_sql = _encode_lexicon(lexicon)
    retagged_sql = let(
        f"transform(tokens, (token, i) -> {_tag_token_sql()})", kinds="split(shape, '')"
    )
    # Only the grammar rules distinguish verbs from other keywords, so V -> K alone needs no retagging.
    tagged_sql = f"if(shape = replace(typed, 'V', 'K'), tokens, {retagged_sql})"
    is_term = f"NOT contains('~{_SEPARATOR_KINDS}', get(merged, i).kind)"
    metrics_sql = let(
        f"struct({', '.join(f'{_aggregate_metric_sql(metric)} AS {metric}' for metric in METRICS)})",
        tokens=f"transform(regexp_extract_all(text, {quote(_token_regex(tokens_by_word))}, 0), word -> {_lexicon_lookup_sql(tokens_by_word)})",
        typed="array_join(tokens.kind, '')",
        shape=_apply_grammar_rules("typed"),
        said=f"filter({tagged_sql}, token -> NOT contains('{_SKIPPED_KINDS}', token.kind))",
        merged=f"if({contains_any('shape', '~|')}, transform(said, (token, i) -> {_merge_range_sql()}), said)",
        terms=f"filter(merged, token -> NOT contains('~{_SEPARATOR_KINDS}', token.kind))",
        kinds_before=f"filter(array_prepend(merged.kind, '_'), (kind, i) -> {is_term})",
        readings=f"filter(transform(terms, (term, i) -> {_extract_reading_sql(unit_factors_sql)}), reading -> reading IS NOT NULL)",
    )
    # As in strict extraction, the generator stops a pushed-down metric filter from re-evaluating the expression.
    return text_df.selectExpr("* EXCEPT (text)", f"inline(array({metrics_sql}))")


def _apply_rewrite_rules(expr: str, rules: Iterable[tuple[str, str]]) -> str:
    for pattern, replacement in rules:
        expr = f"regexp_replace({expr}, {quote(pattern)}, {quote(replacement)})"
    return expr


def _apply_grammar_rules(shape: str) -> str:
    """Build SQL that applies the word, clause and number rules to a shape string."""
    clauses_sql = f"if(worded RLIKE '{_CLAUSE_KINDS}', {_apply_rewrite_rules('worded', _CLAUSE_RULES)}, worded)"
    return _apply_rewrite_rules(
        let(clauses_sql, worded=_apply_rewrite_rules(shape, _WORD_RULES)), _NUMBER_RULES
    )


def _token_regex(known_tokens: Iterable[str]) -> str:
    """Build the tokeniser regex: known phrases first, then numbers, English words and runs of unknown Thai."""
    phrases = sorted(token for token in known_tokens if not slang.is_plain_word(token))
    english_phrases = [
        phrase for phrase in phrases if phrase.isascii() and phrase[-1].isalnum()
    ]
    other_regex = _build_prefix_regex(
        phrase for phrase in phrases if phrase not in english_phrases
    )
    unknown_thai_regex = (
        f"(?:(?!{other_regex}|{numbers.THAI_NUMBER}){THAI_CHARACTER})++"
    )
    english_regex = (
        f"(?=[!-~]){_build_prefix_regex(english_phrases)}(?![a-z]|(?<=[0-9])[0-9/])"
    )
    alternatives = (
        english_regex,
        _NON_QUANTITY_PATTERN,
        f"(?![a-z0-9]){other_regex}",
        numbers.NUMBER,
        _WORD,
        unknown_thai_regex,
        clock.SPAN_TOKEN,
    )
    return f"(?! )(?:{'|'.join(alternatives)})"


def _build_prefix_regex(phrases: Iterable[str]) -> str:
    """Build a regex matching any of the sorted phrases, using lookaheads to branch on first-character ranges."""
    groups = groupby(phrases, key=lambda phrase: phrase[0])
    branches = [
        (re.escape(initial), any_of(phrase[1:] for phrase in group))
        for initial, group in groups
    ]
    range_patterns = (
        f"(?=[{batch[0][0]}-{batch[-1][0]}])(?:{'|'.join(map(''.join, batch))})"
        for batch in batched(branches, _INITIALS_IN_RANGE)
    )
    return f"(?:{'|'.join(range_patterns)})"


def _encode_lexicon(
    lexicon: Mapping[str, slang.LexiconEntry],
) -> tuple[dict[str, dict], str]:
    """Return the encoded token for each word, and SQL for the unit-by-metric table of conversion factors."""
    unit_indexes, tokens_by_word = {}, {}
    for word, entry in lexicon.items():
        unit_index = (
            unit_indexes.setdefault(tuple(entry.worth.items()), len(unit_indexes))
            if entry.worth
            else None
        )
        metric_index = (
            _METRIC_INDEX.get(entry.metric, len(METRICS)) if entry.metric else None
        )
        tokens_by_word[word] = {
            "kind": entry.kind,
            "metric": metric_index,
            "unit": unit_index,
            "number": entry.number,
        }
    unit_factors = [
        [dict(factors).get(metric) for metric in METRICS] for factors in unit_indexes
    ]
    return tokens_by_word, _literal_sql(unit_factors, "array<array<double>>")


def _lexicon_lookup_sql(tokens_by_word: Mapping[str, dict]) -> str:
    """Build SQL that resolves ``word`` to a token. Spark map lookups are linear, so the lexicon is hash-bucketed."""
    buckets = [{} for _ in tokens_by_word]
    for word, token in tokens_by_word.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = token
    lexicon_sql = _literal_sql(buckets, f"array<map<string, {_TOKEN_INFO_DDL}>>")
    keywords_by_initial = {
        initial: [
            {"spelling": word, "metric": _METRIC_INDEX[metric]}
            for word, metric in group
        ]
        for initial, group in groupby(
            sorted(slang.get_fuzzy_keywords().items()), key=lambda item: item[0][0]
        )
    }
    # Typos rarely affect the first letter, so only fuzzy-match keywords that share it.
    candidates_sql = f"{_literal_sql(keywords_by_initial, 'map<string, array<struct<spelling string, metric int>>>')}[left(word, 1)]"
    fuzzy_matches_sql = f"filter({candidates_sql}, keyword -> levenshtein(word, keyword.spelling, 1) = 1)"
    fuzzy_metric_sql = f"if(word > '~', NULL, get({fuzzy_matches_sql}, 0).metric)"
    fallback_kind_sql = """CASE WHEN meant IS NOT NULL THEN 'T' WHEN word > '~' THEN 'y' WHEN endswith(word, 'ly') THEN 't'
                      WHEN word RLIKE '..[^su]s$' THEN 'z' ELSE 'w' END"""
    # Inside a lambda, RLIKE decodes its pattern for every word, so the long pattern uses regexp_extract instead.
    return f"""coalesce(
        {lexicon_sql}[int(crc32(word) % {len(buckets)})][word],
        CASE WHEN word < ':' AND word RLIKE {quote(f"^{DECIMAL}$")} THEN {_token_struct_sql("'#'", number="word")}
             WHEN regexp_extract(word, {quote(f"^{numbers.NUMBER}$")}, 0) <> ''
             THEN {_token_struct_sql("if(word RLIKE '^[0-9]', '#', 'n')", number=numbers.parse_number("word"))}
             WHEN word > '~' AND word RLIKE {quote(f"^{clock.SPAN_TOKEN}")}
             THEN {_token_struct_sql("'s'", number=clock.span_duration_hours("word"))}
             ELSE {let(_token_struct_sql(fallback_kind_sql, metric="meant"), meant=fuzzy_metric_sql)} END)"""


def _tag_token_sql() -> str:
    """Build SQL that gives token ``i`` its rewritten kind and adds any trailing half or minutes to its number."""
    has_minutes = "get(kinds, i + 2) = 'm' AND get(tokens, i + 2).number < 60"
    fraction_sql = f"""CASE WHEN '+' IN (get(kinds, i + 1), get(kinds, i + 2)) THEN 0.5D
                    WHEN {has_minutes} THEN get(tokens, i + 2).number / 60 ELSE 0D END"""
    ignored_sql = _token_struct_sql("'x'")
    tagged_sql = _token_struct_sql(
        "kinds[i]", "token.metric", "token.unit", f"token.number + {fraction_sql}"
    )
    return f"if(kinds[i] IN ('x', 'O'), {ignored_sql}, {tagged_sql})"


def _merge_range_sql() -> str:
    """Build SQL that replaces token ``i`` with the midpoint if it ends a range, or a ``~`` token if it starts one."""

    def is_range(start: int, end: int) -> str:
        start_token = f"get(said, i + {start})"
        end_token = f"get(said, i + {end})"
        same_units = " = ".join(
            f"get(said, i + {offset + 1}).unit" for offset in (start, end)
        )
        return f"""(contains('~|', get(said, i + {end - 1}).kind) AND {same_units if end - start > 2 else "true"}
                    AND {start_token}.number < {end_token}.number AND {end_token}.number <= {_MAX_RANGE_SPREAD} * {start_token}.number)"""

    range_start_sql = f"""CASE WHEN {is_range(-2, 0)} THEN said[i - 2].number
                     WHEN {is_range(-3, 0)} THEN said[i - 3].number ELSE token.number END"""
    midpoint_sql = _token_struct_sql(
        "token.kind",
        "token.metric",
        "token.unit",
        f"(token.number + {range_start_sql}) / 2",
    )
    return f"""CASE WHEN token.number IS NULL THEN token
                    WHEN {is_range(0, 2)} OR {is_range(0, 3)} THEN {_token_struct_sql("'~'")} ELSE {midpoint_sql} END"""


def _extract_reading_sql(unit_factors_sql: str) -> str:
    """Build SQL that extracts the metric and amount from term ``i``, if any.

    A number can bind to a unit that names the metric (``8000 steps``), the preceding keyword
    (``workout 30 min``) or the following keyword (``30 min workout``). It binds to the first candidate
    that matches its unit and magnitude, preferring candidates with no other number. A number with its
    own subject (``sleep 7 h, meeting 2 h``) does not fall back to a keyword whose phrase is complete.
    """

    def is_terminator(term: str) -> str:
        return f"contains('{_TERMINATOR_KINDS}', {term}.kind)"

    def starts_phrase(index: str) -> str:
        return f"contains('{_SEPARATOR_KINDS}', get(kinds_before, {index}))"

    def peek(offset: int, field: str) -> str:
        return f"if(n_following >= {offset}, terms[i + {offset}].{field}, NULL)"

    def any_since_keyword(condition: str) -> str:
        return f"(distance > 1 AND exists(sequence(i - distance + 1, i - 1), j -> {condition}))"

    def get_unit_factor(metric: str) -> str:
        return f"get(worth, {metric})"

    unit_optional_indexes = ", ".join(
        str(_METRIC_INDEX[metric]) for metric in _UNIT_OPTIONAL_METRICS
    )
    prev_kind = "get(terms, i - 1).kind"
    is_near_keyword = f"(distance = 1 OR distance = 2 AND contains(if(keyword.kind = 'U', 'wy', 'y'), {prev_kind}))"
    is_keyword_unbound = f"""NOT {any_since_keyword("terms[j].number IS NOT NULL")} AND NOT (keyword.unit IS NOT NULL
        AND NOT {starts_phrase("i - distance")} AND get(terms, i - distance - 1).number IS NOT NULL)"""
    is_unit_optional = f"""{is_keyword_unbound} AND contains('uHf', {peek(1, "kind")}) IS NOT TRUE AND term.kind <> 'a'
        AND if(keyword.metric = {_METRIC_INDEX["steps"]}, term.number >= {_MIN_STEP_COUNT} AND {is_near_keyword},
               keyword.metric IN ({unit_optional_indexes}) AND distance = 1)"""
    in_same_phrase = (
        f"NOT {starts_phrase('i')} AND NOT {any_since_keyword(starts_phrase('j'))}"
    )
    has_own_subject = f"""contains('wyz', {prev_kind}) AND NOT {starts_phrase("i")}
                          AND {any_since_keyword(f"terms[j].unit IS NOT NULL OR {starts_phrase('j')}")}"""
    prev_keyword_factor = f"""if(keyword.kind = 'k' OR ({has_own_subject}), NULL,
                          coalesce({get_unit_factor("keyword.metric")}, if({is_unit_optional}, 1D, NULL)))"""
    next_metrics = (peek(offset, "metric") for offset in (1, 2))
    unit_match, next_match = (
        _validated_amount_sql(metric, f"term.number * {get_unit_factor(metric)}")
        for metric in next_metrics
    )
    prev_match = _validated_amount_sql("keyword.metric", "amount_behind")
    next_indexes = [f"i + {offset + 1}" for offset in range(_MAX_PHRASE_DISTANCE)]
    prev_terms = [
        f"get(terms, i - {offset + 1})" for offset in range(_MAX_KEYWORD_DISTANCE)
    ]
    phrase_end = _first_match_index_sql(
        f"{starts_phrase(index)} IS NOT FALSE OR {is_terminator(f'terms[{index}]')}"
        for index in next_indexes
    )
    best_match = let(
        f"""coalesce(if({peek(2, "number")} IS NULL, {unit_match}, NULL),
                     if({in_same_phrase} AND {is_keyword_unbound}, {prev_match}, NULL),
                     if(coalesce({peek(3, "number")}, {peek(4, "number")}) IS NULL, {next_match}, NULL),
                     {unit_match}, {prev_match}, {next_match})""",
        n_following=f"coalesce({phrase_end} - 1, {_MAX_PHRASE_DISTANCE})",
        distance=_first_match_index_sql(
            f"{term}.metric IS NOT NULL OR {is_terminator(term)}" for term in prev_terms
        ),
        keyword="get(terms, i - distance)",
        worth=f"get({unit_factors_sql}, get(terms, i + 1).unit)",
        amount_behind=f"term.number * {prev_keyword_factor}",
    )
    return f"""CASE WHEN term.kind = 'k' THEN struct(term.metric AS metric, 0D AS amount)
                    WHEN term.metric = {_METRIC_INDEX["junk_food"]} THEN struct(term.metric AS metric, 1D AS amount)
                    WHEN term.number IS NOT NULL THEN {best_match} END"""


def _first_match_index_sql(conditions: Iterable[str]) -> str:
    """Build SQL for the 1-based index of the first true condition, or null. Evaluation short-circuits."""
    return f"CASE {' '.join(f'WHEN {condition} THEN {index}' for index, condition in enumerate(conditions, 1))} END"


def _validated_amount_sql(metric: str, amount: str) -> str:
    """Build SQL for a (metric, amount) struct; null if either is missing or the amount is implausible."""
    upper_bounds = ", ".join(f"{PLAUSIBLE_MAXIMUM[name]}D" for name in METRICS)
    is_valid = f"""{metric} IS NOT NULL AND {amount} <= get(array({upper_bounds}), {metric})
               AND ({metric} <> {_METRIC_INDEX["steps"]} OR {amount} >= {_MIN_STEP_COUNT})"""
    return f"if({is_valid}, struct({metric} AS metric, {amount} AS amount), NULL)"


def _aggregate_metric_sql(metric: str) -> str:
    """Build SQL that aggregates a note's ``readings`` for one metric."""
    initial_value = "0D" if metric in (*SUMMED_IN_NOTE, "junk_food") else "double(NULL)"
    merge_sql = (
        "greatest(total, found.amount)"
        if metric in ("steps", "junk_food")
        else "coalesce(total, 0) + found.amount"
    )
    total_sql = f"aggregate(readings, {initial_value}, (total, found) -> if(found.metric = {_METRIC_INDEX[metric]}, {merge_sql}, total))"
    return f"int(coalesce({total_sql}, 0))" if metric == "junk_food" else total_sql


def _token_struct_sql(
    kind: str, metric: str = "NULL", unit: str = "NULL", number: str = "NULL"
) -> str:
    return f"struct({kind} AS kind, int({metric}) AS metric, int({unit}) AS unit, double({number}) AS number)"


def _literal_sql(value: object, ddl: str) -> str:
    """Build SQL for a nested value, which the optimiser constant-folds into a single literal."""
    return f"from_json({quote(json.dumps(value, ensure_ascii=False))}, {quote(ddl)})"
