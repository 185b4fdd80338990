"""Format-preserving pseudonyms for personal data, in SQL expressions only.

A value that passes its format's validation is read as a row of symbols, each with its own radix.
A Feistel network keyed by HMAC-SHA-256 permutes all such rows, and the result is written back into
the value's layout with fresh check digits. So a pseudonym is valid too, equal values get equal
pseudonyms in any document and layout, and different values never share one. Nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import evaluate_once, quote
from millrace.llm.documents import temp_column_name

FEISTEL_ROUNDS = 10

_MONTHS = "January February March April May June July August September October November December".split()

# What each field of a date layout matches.
_DATE_FIELDS = {
    "yyyy": r"\d{4}",
    "MMMM": "|".join(_MONTHS),
    "MMM": "|".join(month[:3] for month in _MONTHS),
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}


class PiiFormat(NamedTuple):
    """One way of writing a kind of value.

    `valid`, `symbols` and `radices` are SQL over the matched `value` and its `digits`, an array.
    `written` may also use the `permuted` symbols. Formats of the same kind share their pseudonyms.
    """

    kind: str
    pattern: str
    valid: str
    symbols: str
    written: str
    radices: str = "array_repeat(10, size(symbols))"


def _let(name: str, value: str, body: str) -> str:
    """`body`, with `value` computed once and known as `name`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _replace_matches(text: str, pattern: str, fillings: str) -> str:
    """`text` with the matches of `pattern` replaced by the elements of an array, in order."""
    return f"""array_join(zip_with(split({text}, {quote(pattern)}), {fillings},
        (gap, filling) -> concat(gap, coalesce(string(filling), ''))), '')"""


def _extract_matches(text: str, pattern: str) -> str:
    return f"regexp_extract_all({text}, {quote(pattern)}, 0)"


def _replace_digits(digits: str) -> str:
    return _replace_matches("value", "[0-9]", digits)


def _luhn_sum(digits: str) -> str:
    terms = f"transform(reverse({digits}), (d, place) -> if(place % 2 = 0, d, 2 * d - if(d > 4, 9, 0)))"
    return f"aggregate({terms}, 0, (total, term) -> total + term)"


def _card_format() -> PiiFormat:
    """The first digit, which tells the card network, stays."""
    check = f"pmod(-{_luhn_sum('array_append(body, 0)')}, 10)"
    return PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        valid=f"digits[0] > 0 AND {_luhn_sum('digits')} % 10 = 0",
        symbols="slice(digits, 2, size(digits) - 2)",
        written=_let(
            "body",
            "array_prepend(permuted, digits[0])",
            _replace_digits(f"array_append(body, {check})"),
        ),
    )


def _iban_format() -> PiiFormat:
    """The country and any letters of the bank code stay."""

    def remainder(iban: str) -> str:
        characters = _extract_matches(
            f"concat(substr({iban}, 5), left({iban}, 4))", "[0-9A-Z]"
        )
        return f"""aggregate({characters}, 0,
            (rest, c) -> (rest * if(c < 'A', 10, 100) + int(conv(c, 36, 10))) % 97)"""

    checked = f"overlay(draft PLACING format_string('%02d', 98 - {remainder('draft')}) FROM 3)"
    return PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{0,2}\d)?)",
        valid=f"size(digits) > 7 AND substr(value, 3, 2) BETWEEN '02' AND '98' AND {remainder('value')} = 1",
        symbols="slice(digits, 3, size(digits))",
        written=_let(
            "draft", _replace_digits("concat(array(0, 0), permuted)"), checked
        ),
    )


def _ssn_format() -> PiiFormat:
    """Areas run from 001 to 899 without 666; groups and serial numbers start at 1."""
    area, group, serial = (f"int(split_part(value, '-', {part}))" for part in (1, 2, 3))
    return PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        valid=f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0",
        symbols=f"array({area} - if({area} > 666, 2, 1), {group} - 1, {serial} - 1)",
        radices="array(898, 99, 9999)",
        written="""format_string('%03d-%02d-%04d',
            permuted[0] + if(permuted[0] < 665, 1, 2), permuted[1] + 1, permuted[2] + 1)""",
    )


def _phone_format(pattern: str, prefix_digits: str) -> PiiFormat:
    return PiiFormat(
        "phone",
        pattern,
        valid="size(digits) BETWEEN 8 AND 15",
        symbols=f"slice(digits, {prefix_digits} + 1, size(digits))",
        written=_replace_digits(f"concat(slice(digits, 1, {prefix_digits}), permuted)"),
    )


def _ip_address_format() -> PiiFormat:
    """Each octet keeps its number of digits."""
    octets = "split(value, '[.]')"
    least, choices = (
        f"element_at(array({row}), length(octet))"
        for row in ("0, 10, 100", "10, 90, 156")
    )
    return PiiFormat(
        "ipv4",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        valid=f"forall({octets}, octet -> int(octet) >= {least} AND int(octet) <= 255)",
        symbols=f"transform({octets}, octet -> int(octet) - {least})",
        radices=f"transform({octets}, octet -> {choices})",
        written=f"array_join(zip_with({octets}, permuted, (octet, symbol) -> string(symbol + {least})), '.')",
    )


def _date_format(layout: str) -> PiiFormat:
    """The years 1900 to 2099 have 17 x 4297 days, so two symbols cover them exactly."""
    parts = re.findall(r"\w+|\W", layout)
    letters = (part[0] for part in parts if part in _DATE_FIELDS)
    fields = {
        letter: f"get({_extract_matches('value', '[0-9A-Za-z]+')}, {place})"
        for place, letter in enumerate(letters)
    }
    if "MMM" in layout:
        fields["M"] = (
            f"find_in_set(left({fields['M']}, 3), '{','.join(month[:3] for month in _MONTHS)}')"
        )
    iso = f"concat({fields['y']}, '-', {fields['M']}, '-', {fields['d']})"
    day = f"datediff(try_cast({iso} AS date), DATE'1900-01-01')"
    return PiiFormat(
        "date",
        "".join(
            f"(?:{_DATE_FIELDS[part]})" if part in _DATE_FIELDS else f"[{part}]"
            for part in parts
        ),
        valid=f"{day} >= 0 AND {day} < 17 * 4297",
        symbols=f"array(int({day} div 4297), {day} % 4297)",
        radices="array(17, 4297)",
        written=f"""date_format(
            to_timestamp_ntz(date_add(DATE'1900-01-01', permuted[0] * 4297 + permuted[1])), '{layout}')""",
    )


def _alphanumeric_format(
    kind: str, pattern: str, symbol: str, letters: int, valid: str = "true"
) -> PiiFormat:
    """Among the characters that match `symbol`, digits stay digits and letters keep their case."""
    characters = _extract_matches("value", symbol)
    zero = "ascii(if(c < 'A', '0', if(c < 'a', 'A', 'a')))"
    return PiiFormat(
        kind,
        pattern,
        valid=valid,
        symbols=f"transform({characters}, c -> ascii(c) - {zero})",
        radices=f"transform({characters}, c -> if(c < 'A', 10, {letters}))",
        written=_replace_matches(
            "value",
            symbol,
            f"zip_with({characters}, permuted, (c, symbol) -> chr(symbol + {zero}))",
        ),
    )


def _email_format() -> PiiFormat:
    """Letters and digits before the @ are permuted; punctuation and the domain stay."""
    pattern = r"[0-9A-Za-z][\w.+-]{0,63}+@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}"
    return _alphanumeric_format("email", pattern, "[0-9A-Za-z](?=.*@)", letters=26)


def _credential_format() -> PiiFormat:
    """A long hexadecimal number assigned to a telling name. Checksums and placeholders without a digit stay."""
    name = "(?i:(?:api|access|auth)?(?:token|secret|key)|password)"
    pattern = rf"""{name}["']? ?[:=] ?["']?[0-9A-Fa-f]{{32,128}}"""
    return _alphanumeric_format(
        "credential",
        pattern,
        "[0-9A-Fa-f](?=[0-9A-Fa-f]*$)",
        letters=6,
        valid="size(digits) > 0",
    )


FORMATS = (
    _email_format(),
    _credential_format(),
    _iban_format(),
    _card_format(),
    _ssn_format(),
    # North American numbers have ten digits after an optional 1; others keep their first two.
    _phone_format(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
        "size(digits) - 10",
    ),
    _phone_format(r"\+[2-9](?:\)?[ .-]?\(?\d){7,14}", "2"),
    _ip_address_format(),
    # A date that fits two layouts takes the first, so those of fixed width lead.
    *map(_date_format, ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy")),
    *map(
        _date_format,
        (
            "d.M.yyyy",
            "M/d/yyyy",
            "d MMMM yyyy",
            "MMMM d, yyyy",
            "d MMM yyyy",
            "MMM d, yyyy",
        ),
    ),
)


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace the valid values in `text` by pseudonyms, and add `n_replaced` and `replaced_kinds`.

    Values that fail validation or are part of a longer word or number stay. A pseudonym is as long
    as its value, except for a date with a month's name or without leading zeros. Each row is handled
    on its own: null and empty texts stay as they are, repeated rows get equal results and other
    columns pass through, unless they are named like an output.

    What is derived from `key` shows in the query plan, so guard plans and event logs like the key.
    """
    return _replace_pii(docs, formats, _feistel_expr(key, backwards=False))


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Undo `pseudonymize`, given the same key and formats.

    A date of no fixed width comes back as the same day, but may gain or lose a leading zero or have
    its month written out, since a pseudonym such as 12 May 1950 does not show which was used.
    """
    return _replace_pii(docs, formats, _feistel_expr(key, backwards=True))


def _feistel_expr(key: str, backwards: bool) -> str:
    """SQL that permutes `symbols`. The halves of the network are the even and the odd places."""
    if not key:
        raise ValueError("the key must not be empty")
    block = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner, outer = (
        f"X'{bytes(byte ^ pad for byte in block).hex()}'" for pad in (0x36, 0x5C)
    )
    other_half = "filter(state, (other, spot) -> spot % 2 != turn % 2)"
    message = (
        f"binary(to_json(array(array(turn, place), radices, {other_half})) || kind)"
    )
    digest = f"sha2(concat({outer}, unhex(sha2(concat({inner}, {message}), 256))), 256)"
    turns, sign = (
        (f"{FEISTEL_ROUNDS}, 1", "-") if backwards else (f"1, {FEISTEL_ROUNDS}", "+")
    )
    shifted = f"int(pmod(symbol {sign} bigint(conv(left({digest}, 15), 16, 10)), radices[place]))"
    return f"""aggregate(sequence({turns}), symbols, (state, turn) ->
        transform(state, (symbol, place) -> if(place % 2 = turn % 2, {shifted}, symbol)))"""


def _replacement_expr(formats: Sequence[PiiFormat], permutation: str) -> str:
    """SQL for the `kind` of a matched `value`, null if it is not valid, and how it is to be `written`."""

    def by_format(part: Callable[[PiiFormat], str]) -> str:
        return f"CASE chosen {' '.join(f'WHEN {n} THEN {part(form)}' for n, form in enumerate(formats))} END"

    tests = " ".join(
        f"WHEN if(value RLIKE {quote(f'^(?:{form.pattern})$')}, {form.valid}, false) THEN {number}"
        for number, form in enumerate(formats)
    )
    steps = {
        "digits": f"cast({_extract_matches('value', '[0-9]')} AS array<int>)",
        "chosen": f"CASE {tests} END",
        "kind": by_format(lambda form: quote(form.kind)),
        "symbols": by_format(lambda form: form.symbols),
        "radices": by_format(lambda form: form.radices),
        "permuted": permutation,
    }
    sql = f"named_struct('kind', kind, 'written', coalesce({by_format(lambda form: form.written)}, value))"
    for name, step in reversed(steps.items()):
        sql = _let(name, step, sql)
    return sql


def _replace_pii(
    docs: DataFrame, formats: Sequence[PiiFormat], permutation: str
) -> DataFrame:
    # A value stands apart from letters and decimals, but a time may follow a date.
    choice = "|".join(form.pattern for form in formats)
    pattern = (
        rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{choice})(?:(?=T\d\d:)|(?![0-9A-Za-z]|\.\d))"
    )
    candidates = (
        f"if(text RLIKE '[0-9@]', {_extract_matches('text', pattern)}, array())"
    )
    found = temp_column_name()
    replacements = (
        f"transform({candidates}, value -> {_replacement_expr(formats, permutation)})"
    )
    kinds = F.array_compact(F.col(found)["kind"])
    rewritten = F.expr(_replace_matches("text", pattern, f"{found}.written"))
    outputs = {
        "text": F.when(F.size(kinds) > 0, rewritten).otherwise(F.col("text")),
        "n_replaced": F.size(kinds).cast("long"),
        "replaced_kinds": kinds,
    }
    return evaluate_once(docs, **{found: replacements}).withColumns(outputs).drop(found)
