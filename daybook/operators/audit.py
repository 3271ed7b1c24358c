"""Extraction quality checks: missed values, incorrect matches and double counting.

Notes are projected to a few narrow columns before deduplication, so their text is
never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.columns import AMOUNT_METRICS, SUMMED_IN_DAY
from daybook.functions import matching
from daybook.functions.sql import exprs, explode_records, over, quote
from daybook.functions.text import WORD_CHARACTER, script_of
from daybook.functions.vocabulary import (
    ANY_GAP,
    DEFAULT_VOCABULARY,
    DECIMAL,
    Pattern,
    Vocabulary,
)
from daybook.limits import DEFAULT_LIMITS, Limits
from daybook.operators.notes import with_text
from daybook.runtime import checkpoint

# English keywords and cues to check for misspellings.
SPELLCHECK_KEYWORDS = (
    "sleep",
    "steps",
    "exercise",
    "workout",
    "coffee",
    "water",
    "screen",
    "alcohol",
    "beer",
    "wine",
    "junk",
    "soda",
)

# Words are hash-partitioned across this many frequent-item sketches, each accurate to about 0.04% of its input.
_WORD_SHARDS = 64
_MAX_TRACKED_WORDS = 4096


def extraction_coverage(
    notes: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count, per script and metric, the notes that contain a keyword and how many of those yield a value."""
    checks = {}
    for metric in AMOUNT_METRICS:
        checks[f"names_{metric}"] = matching.contains_any(
            "text", vocabulary.keywords_of(metric)
        )
        checks[f"yields_{metric}"] = matching.has_match(
            "text", vocabulary.patterns_of(metric)
        )
    per_script = (
        _with_script(notes)
        .selectExpr(
            "note_id",
            "script",
            *(f"{check} AS {name}" for name, check in checks.items()),
        )
        .distinct()
        .groupBy("script")
        .agg(
            *exprs(
                "count(*) AS total", *(f"count_if({name}) AS {name}" for name in checks)
            )
        )
    )
    per_metric = explode_records(
        {
            "metric": quote(metric),
            "n_notes": "total",
            "n_keyword": f"names_{metric}",
            "n_extracted": f"yields_{metric}",
        }
        for metric in AMOUNT_METRICS
    )
    return per_script.selectExpr("script", per_metric).selectExpr(
        "*", "try_divide(n_keyword - n_extracted, n_keyword) AS miss_rate"
    )


def vocabulary_candidates(notes: DataFrame) -> DataFrame:
    """Count the word pairs surrounding numbers that no built-in pattern matches."""
    word_regex = quote(f"^{WORD_CHARACTER}*")
    unparsed_numbers = (
        _find_unparsed_numbers(with_text(notes))
        .selectExpr(
            "note_id",
            "user_id",
            "place",
            f"reverse(regexp_extract(reverse(rtrim(lead_in)), {word_regex}, 0)) AS word_before",
            f"regexp_extract(follow_up, {word_regex}, 0) AS word_after",
        )
        .distinct()
    )
    return unparsed_numbers.groupBy("word_before", "word_after").agg(
        *exprs(
            "count(*) AS n_numbers",
            "count(DISTINCT user_id) AS n_users",
            "min(note_id) AS example_note_id",
        )
    )


def cross_topic_numbers(
    notes: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return matches where another metric's keyword appears between the matched keyword and its number."""
    patterns = [pattern for pattern in vocabulary.patterns if pattern.gap == ANY_GAP]
    per_pattern = explode_records(
        {
            "pattern_name": quote(pattern.name),
            "tails": matching.extract_captures("text", pattern, matching.TAIL),
        }
        for pattern in patterns
    )
    when_clauses = []
    for pattern in patterns:
        other_keywords = vocabulary.keywords_of(
            *(metric for metric in AMOUNT_METRICS if metric != pattern.metric)
        )
        when_clauses.append(
            f"WHEN {quote(pattern.name)} THEN {matching.contains_any('gap_text', other_keywords)}"
        )
    return (
        with_text(notes)
        .selectExpr("note_id", "user_id", per_pattern)
        .selectExpr(
            "note_id", "user_id", "pattern_name", "posexplode(tails) AS (place, tail)"
        )
        .selectExpr(
            "note_id",
            "pattern_name",
            "place + 1 AS match_no",
            "user_id",
            f"double(regexp_extract(tail, {quote(DECIMAL)}, 0)) AS amount",
            f"regexp_extract(tail, {quote(ANY_GAP)}, 0) AS gap_text",
        )
        .filter(f"CASE pattern_name {' '.join(when_clauses)} END")
        .distinct()
    )


def misspelled_keywords(notes: DataFrame) -> DataFrame:
    """Find words of four or more letters at edit distance 1 from an English keyword they do not contain."""
    near_matches_sql = ", ".join(
        f"if(levenshtein(word, {keyword}, 1) = 1 AND NOT contains(word, {keyword}), {keyword}, NULL)"
        for keyword in map(quote, SPELLCHECK_KEYWORDS)
    )
    occurrences = (
        with_text(notes)
        .selectExpr(
            "note_id",
            "user_id",
            "posexplode(regexp_extract_all(text, '[a-z]{4,}', 0)) AS (place, word)",
        )
        .selectExpr("*", f"explode(array({near_matches_sql})) AS keyword")
        .filter("keyword IS NOT NULL")
        .distinct()
    )
    return occurrences.groupBy("keyword", "word").agg(
        *exprs(
            "count(*) AS n_uses",
            "count(DISTINCT note_id) AS n_notes",
            "count(DISTINCT user_id) AS n_users",
        )
    )


def frequent_unparsed_words(
    notes: DataFrame,
    min_share: float = 0.005,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Find words making up at least ``min_share`` of all words in unparsed notes, using fixed-size sketches.

    The cutoff is 10% below ``min_share`` so that sketch error cannot drop a qualifying word.
    """
    cutoff = 0.9 * min_share
    top_k = int(1 / cutoff) + 1
    shards = (
        with_text(notes)
        .filter(f"NOT {matching.has_any_metric('text', vocabulary)}")
        .selectExpr(
            f"explode(regexp_extract_all(text, {quote(WORD_CHARACTER + '+')}, 0)) AS word"
        )
        .groupBy(*exprs(f"pmod(xxhash64(word), {_WORD_SHARDS})"))
        .agg(
            *exprs(
                f"approx_top_k(word, {top_k}, {max(_MAX_TRACKED_WORDS, 16 * top_k)}) AS leaders",
                "count(*) AS n_words",
            )
        )
    )
    return (
        shards.agg(
            *exprs(
                "flatten(collect_list(leaders)) AS leaders",
                "sum(n_words) AS total_words",
            )
        )
        .selectExpr("inline(leaders) AS (word, est_count)", "total_words")
        .filter(f"est_count >= {cutoff!r}D * total_words")
    )


def sample_for_review(
    notes: DataFrame, per_stratum: int = 50, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return a deterministic sample stratified by script and parse outcome, with stratum sizes for weighting.

    Each task keeps its ``per_stratum`` lowest hashes before the shuffle, and the text is
    joined back afterwards, for the sampled notes only.
    """
    stratum_columns = ["script", "parsed"]
    classified = checkpoint(
        _with_script(notes.filter("note IS NOT NULL"))
        .selectExpr(
            "note_id",
            "script",
            f"{matching.has_any_metric('text', vocabulary)} AS parsed",
        )
        .distinct()
    )
    sample_window = over(
        stratum_columns, order="md5(concat('review|', string(note_id))), note_id"
    )
    sampled_ids = classified.selectExpr(
        "*", f"row_number() {sample_window} AS draw"
    ).filter(f"draw <= {per_stratum:d}")
    stratum_sizes = classified.groupBy(*stratum_columns).agg(
        *exprs("count(*) AS stratum_size")
    )
    # There are at most eight strata, which bounds the size of both broadcasts.
    sample = F.broadcast(sampled_ids.join(F.broadcast(stratum_sizes), stratum_columns))
    return (
        notes.join(sample, "note_id")
        .select("note_id", *stratum_columns, "note", "stratum_size")
        .distinct()
    )


def duplicate_note_inflation(
    parsed_notes: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the days with duplicate note text and how much the duplicates inflate their totals.

    Texts are compared by SHA-256 hash, so shuffle size does not depend on note length.
    """
    distinct_notes = (
        parsed_notes.filter("date IS NOT NULL AND note IS NOT NULL")
        .groupBy("user_id", "date", *exprs("unhex(sha2(note, 256))"))
        .agg(
            *exprs(
                "count(*) AS n_copies",
                *(f"coalesce(max({name}), 0) AS {name}" for name in SUMMED_IN_DAY),
            )
        )
    )
    threshold = limits.sql("exercise_min")
    return (
        distinct_notes.groupBy("user_id", "date")
        .agg(
            *exprs(
                "sum(n_copies - 1) AS n_surplus",
                *(
                    f"sum(if(n_copies > 1, (n_copies - 1) * {name}, 0)) AS extra_{name}"
                    for name in SUMMED_IN_DAY
                ),
                f"sum(n_copies * exercise_min) >= {threshold} AND sum(exercise_min) < {threshold} AS false_exercise_day",
            )
        )
        .filter("n_surplus > 0")
    )


def _with_script(notes: DataFrame) -> DataFrame:
    return with_text(notes).withColumn("script", script_of(F.col("text")))


def _find_unparsed_numbers(texts: DataFrame) -> DataFrame:
    """Return one row per number that no built-in pattern matches, with the text up to each adjacent number.

    ``lead_in`` and ``follow_up`` determine whether a number matches, so splitting on numbers is enough.
    Where words overlap, as in ``5 minscreen``, the previous match also matters, which requires a regex scan.
    """
    overlaps = sorted(
        {
            overlap
            for pattern in DEFAULT_VOCABULARY.patterns
            for overlap in _keyword_overlaps(pattern)
        }
    )
    flagged = texts.selectExpr(
        "*", f"{matching.contains_any('text', overlaps)} AS needs_scan"
    )
    is_parsed = " OR ".join(
        _pattern_matches_sql(pattern, "found")
        for pattern in DEFAULT_VOCABULARY.patterns
    )
    unparsed_sql = f"filter(arrays_zip(lead_in, number, follow_up), found -> needs_scan OR NOT ({is_parsed}))"
    return (
        _mask_parsed_numbers(flagged, only_if="needs_scan")
        .selectExpr(
            "*",
            f"regexp_extract_all(text, {quote(DECIMAL)}, 0) AS number",
            f"split(text, {quote(f'{DECIMAL} ?')}) AS pieces",
        )
        .selectExpr(
            "*",
            "slice(pieces, 1, size(number)) AS lead_in",
            "slice(pieces, 2, size(number)) AS follow_up",
        )
        .selectExpr(
            "note_id", "user_id", f"posexplode({unparsed_sql}) AS (place, found)"
        )
        .selectExpr("note_id", "user_id", "place", "found.*")
    )


def _pattern_matches_sql(pattern: Pattern, struct: str) -> str:
    """Build a SQL predicate testing the pattern against a struct of ``lead_in``, ``number`` and ``follow_up``."""
    has_unit = (
        " OR ".join(
            f"startswith({struct}.follow_up, {quote(unit)})" for unit in pattern.units
        )
        or "true"
    )
    if pattern.gap == ANY_GAP:
        has_keyword = matching.contains_any(f"{struct}.lead_in", pattern.keywords)
    else:
        suffixes = (word + gap for word in pattern.keywords for gap in (" ", ""))
        has_keyword = " OR ".join(
            f"endswith({struct}.lead_in, {quote(suffix)})" for suffix in suffixes
        )
    # A pattern without units may match only the leading digits of a number.
    number_regex = f"^{pattern.number}$" if pattern.units else f"^{pattern.number}"
    return f"({has_unit}) AND ({has_keyword}) AND {struct}.number RLIKE {quote(number_regex)}"


def _keyword_overlaps(pattern: Pattern) -> set[str]:
    """Return the strings in which a keyword starts inside a word that a scan for the pattern has just consumed."""
    word_offsets = [
        (unit, offset) for unit in pattern.units for offset in range(len(unit))
    ]
    if pattern.gap != ANY_GAP:
        word_offsets += [
            (word, offset)
            for word in pattern.keywords
            for offset in range(1, len(word))
        ]
    return {
        word[:offset] + keyword
        for word, offset in word_offsets
        for keyword in pattern.keywords
        if keyword.startswith(word[offset:]) or word.startswith(keyword, offset)
    }


def _mask_parsed_numbers(texts: DataFrame, only_if: str) -> DataFrame:
    """Mask each number in ``text`` matched by a built-in pattern with ``<``, which normalised text never contains.

    Each pattern in turn wraps what it matches after a keyword in angle brackets, and only the opening brackets
    of non-empty matches are kept. ``ANY_GAP`` can skip these markers, so patterns with other gaps run first.
    Rows where the ``only_if`` column is false are left unchanged.
    """
    for pattern in sorted(
        DEFAULT_VOCABULARY.patterns, key=lambda pattern: pattern.gap == ANY_GAP
    ):
        unit_regex = f" ?{matching.any_of(pattern.units)}" if pattern.units else ""
        match_regex = f"({matching.any_of(pattern.keywords)}{pattern.gap})({pattern.number}{unit_regex})?"
        marked_text = f"replace(replace(regexp_replace(text, {quote(match_regex)}, '$1<$2>'), '<>'), '>')"
        has_keyword = matching.contains_any("text", pattern.keywords)
        texts = texts.withColumn(
            "text", F.expr(f"if({only_if} AND {has_keyword}, {marked_text}, text)")
        )
    return texts.withColumn(
        "text",
        F.expr(
            f"if({only_if}, regexp_replace(text, {quote(f'<{DECIMAL}')}, '<'), text)"
        ),
    )
