"""Builds a vocabulary from a manually maintained table of synonyms and units."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.sql import is_finite
from daybook.functions.text import normalize
from daybook.functions.vocabulary import DEFAULT_VOCABULARY, JUNK, Term, Vocabulary

# Terms are inlined into regexes in the query plan, so the vocabulary must stay small.
MAX_TERMS = 20_000


def filter_valid_terms(
    terms_df: DataFrame, base: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return valid terms, normalised and deduplicated. Duplicate units take the factor with the highest ``term_id``."""
    is_known_pattern = F.col("pattern_name").isin(
        JUNK, *(pattern.name for pattern in base.patterns)
    )
    return (
        terms_df.filter(is_known_pattern)
        .withColumn("text", F.trim(normalize(F.col("term"))))
        .withColumn(
            "factor", F.expr("if(term_kind = 'unit', coalesce(factor, 1D), NULL)")
        )
        .filter(
            f"text <> '' AND (term_kind = 'keyword' OR (factor > 0 AND {is_finite('factor')}))"
        )
        .groupBy("pattern_name", "term_kind", "text")
        .agg(F.expr("max_by(factor, term_id) AS factor"))
    )


def load_vocabulary(
    terms_df: DataFrame,
    base: Vocabulary = DEFAULT_VOCABULARY,
    max_terms: int = MAX_TERMS,
) -> Vocabulary:
    """Extend ``base`` with all valid terms. Raises ``ValueError`` rather than truncating at ``max_terms``."""
    rows = filter_valid_terms(terms_df, base).limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise ValueError(f"the vocabulary has more than {max_terms} distinct terms")
    rows.sort(key=lambda row: (row.pattern_name, row.term_kind, row.text))
    return base.extended(Term(row.pattern_name, row.text, row.factor) for row in rows)
