"""Parse numbers written as digits with separators, as English or Thai words, or as a mix of digits and words."""

from daybook.functions.matching import any_of
from daybook.functions.sql import quote

_ENGLISH_ONES = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen"
).split()
_ENGLISH_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_THAI_ONES = "หนึ่ง สอง สาม สี่ ห้า หก เจ็ด แปด เก้า".split()

_ADDITIVE_VALUES = {
    **{
        word: value
        for words in (_ENGLISH_ONES, _THAI_ONES)
        for value, word in enumerate(words, start=1)
    },
    **{word: 10 * tens for tens, word in enumerate(_ENGLISH_TENS, start=2)},
    "เอ็ด": 1,
    "ยี่": 2,
}
_ENGLISH_FACTORS = {"hundred": 100, "thousand": 1000, "k": 1000}
_THAI_FACTORS = {"สิบ": 10, "ร้อย": 100, "พัน": 1000, "หมื่น": 10_000}

# A comma before three digits is a thousands separator; with one or two digits on each side it is a decimal point.
_DIGITS = r"(?:[0-9]{1,2},[0-9]{1,2}(?![0-9])|(?:[0-9]{1,3}(?:,[0-9]{3})++(?![0-9])|[0-9]++)(?:\.[0-9]+)?)"
# The lookaheads reject other words early, without trying every number word.
_SMALL_ENGLISH_NUMBER = (
    f"(?=[{''.join(sorted({word[0] for word in _ENGLISH_ONES + _ENGLISH_TENS}))}]"
    f"[{''.join(sorted({word[1] for word in _ENGLISH_ONES + _ENGLISH_TENS}))}])"
    f"(?:{any_of(_ENGLISH_TENS)}(?:[ -]?{any_of(_ENGLISH_ONES[:9])})?|{any_of(_ENGLISH_ONES)})(?![a-z])"
)
_THAI_LOOKAHEAD = "(?=[0-9.,]*+ ?[พ-หเแ])"
_FACTOR = "(?:k| ?hundred| ?thousand)(?![a-z])"
_ENGLISH_NUMBER = f"(?:{_DIGITS}|{_SMALL_ENGLISH_NUMBER}|a(?= hundred| thousand))(?:{_FACTOR}(?: (?:and )?{_SMALL_ENGLISH_NUMBER}(?:{_FACTOR})?){{0,2}})?"
_THAI_PLACE = f"(?:{_DIGITS} ?|ยี่|{any_of(_THAI_ONES)})?{any_of(_THAI_FACTORS)}"

THAI_NUMBER = f"{_THAI_LOOKAHEAD}(?:(?:{_THAI_PLACE}){{1,4}}(?:เอ็ด|{any_of(_THAI_ONES)})?|{any_of(_THAI_ONES)})"
NUMBER = f"(?:{THAI_NUMBER}|{_ENGLISH_NUMBER})"


def parse_number(token: str) -> str:
    """Return SQL that parses a ``NUMBER`` match. Each factor multiplies the subtotal since the previous factor."""
    factors = _ENGLISH_FACTORS | _THAI_FACTORS
    parts = f"regexp_extract_all({token}, {quote(f'[0-9.,]+|{any_of([*_ADDITIVE_VALUES, *factors])}')}, 0)"
    digits_value = (
        "try_cast(replace(regexp_replace(part, ',(?![0-9]{3})', '.'), ',') AS double)"
    )
    merge_expr = f"""if({_map_literal(factors)}[part] IS NULL,
                  array(sums[0], sums[1] + coalesce({_map_literal(_ADDITIVE_VALUES)}[part], {digits_value})),
                  array(sums[0] + if(sums[1] = 0, 1, sums[1]) * {_map_literal(factors)}[part], 0D))"""
    aggregate_expr = f"aggregate({parts}, array(0D, 0D), (sums, part) -> {merge_expr}, sums -> sums[0] + sums[1])"
    return f"if({token} RLIKE '[^0-9.]', {aggregate_expr}, try_cast({token} AS double))"


def _map_literal(values: dict[str, int]) -> str:
    return f"map({', '.join(f'{quote(word)}, {value}D' for word, value in values.items())})"
