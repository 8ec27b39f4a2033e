"""Detection, normalization and surrogate generation for each kind of PII.

An entity is a ``kind`` and a ``value`` normalized for case and separators. A surrogate is another
value of that kind, generated from a seed and formatted with each mention's case and separators.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimledger.llm.person_names import SCRIPTS, TITLES, Script
from dimledger.llm.spans import bind_once

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MAILBOX = r"[\p{L}\d._%+-]"
_AT_DOMAIN = r"@(?:[\p{L}\d-]++\.){1,20}\p{L}{2,}+"
_EMAIL = rf"{_MAILBOX}++{_AT_DOMAIN}"
_NUMBER_PATTERNS = {
    "ip": rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ .-]?\d){7,14}",
}
# A possessive suffix is not part of the name.
_CAPITALISED = r"\p{Lu}\p{L}*+(?:(?!['’][sS](?!\p{L}))['’-]\p{L}++){0,3}"
# ITU country calling codes are one to three digits long, depending on their leading digits.
_COUNTRY_CODE = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
_LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]

# Replacement letters for each caseless script, used when scrambling e-mail addresses.
_UNCASED_ALPHABETS = {
    "Arabic": "ابتجحدرزسشصطعفقكلمنهوي",
    "Devanagari": "कखगचजटडतदनपबमयरलवसह",
    "Han": "安白成东方高海华金林明平青山天文新阳永云",
    "Hangul": "가나다라마바사아자차카타파하",
    "Hebrew": "אבגדהוזחטילמנסעפקרשת",
    "Hiragana": "あいうえおかきくけこさしすせそ",
    "Katakana": "アイウエオカキクケコサシスセソ",
}

# From this attempt on, widen the value space beyond the original format so that short values
# stop colliding.
WIDEN_RANGE_ATTEMPT = 4


@dataclass(frozen=True)
class PiiEntities:
    """Rules for e-mail and IPv4 addresses, phone, card and social security numbers, and names.

    A name is a known given name, or a capitalised word following a given name or title. Given and
    family names are separate entities, so a full name and its parts are replaced consistently.
    Once detected, a family name matches wherever it appears capitalised in the same text.
    """

    scripts: Sequence[Script] = SCRIPTS

    @cached_property
    def pattern(self) -> str:
        """Regex matching any mention. The leading lookarounds reject most positions cheaply."""
        names = "|".join(self._given_names)
        after_name = rf"(?<=(?<!\p{{L}})(?:{names}|(?:{'|'.join(TITLES)})\.?) )"
        number = rf"(?=[\d+(])(?<!\d[.-])(?:{'|'.join(_NUMBER_PATTERNS.values())})(?![\p{{L}}\d]|[.-]\d)"
        title = rf"(?:{'|'.join(TITLES)})(?!\p{{L}})"
        name = rf"(?=\p{{Lu}})(?:(?:{names})(?![\p{{L}}\d])|{after_name}(?!{title}){_CAPITALISED})"
        return rf"(?<![\p{{L}}\d])(?:(?<!{_MAILBOX}){_EMAIL}|{number}|{name})"

    def family_names(self, mentions: Column) -> Column:
        """Return distinct family names, longest first so compound names precede their parts."""

        def is_family_name(mention: Column) -> Column:
            return mention.rlike(r"^\p{Lu}[^@]*+$") & ~mention.isin(self._given_names)

        names = F.array_distinct(F.filter(mentions, is_family_name))
        return F.array_sort(names, lambda left, right: F.length(right) - F.length(left))

    def pattern_with(self, family_names: Column) -> Column:
        """Extend ``pattern`` to match these family names alone, except in e-mail addresses."""
        prefix = rf"{self.pattern}|(?=\p{{Lu}})(?<![\p{{L}}\d])(?iu:"
        suffix = rf")(?![\p{{L}}\d]|{_MAILBOX}{{0,64}}+{_AT_DOMAIN})"
        extended = F.concat(
            F.lit(prefix), F.array_join(family_names, "|"), F.lit(suffix)
        )
        return F.when(F.size(family_names) > 0, extended).otherwise(self.pattern)

    def entity(self, mention: Column) -> Column:
        kind = F.when(mention.contains("@"), "email")
        for name, pattern in _NUMBER_PATTERNS.items():
            kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
        kind = kind.when(mention.isin(self._given_names), "given").otherwise("family")

        def build_entity(kind: Column) -> Column:
            digits = F.regexp_replace(mention, r"[^\d+]", "")
            value = F.when(kind.isin("ssn", "card", "phone"), digits).otherwise(
                F.lower(mention)
            )
            return F.struct(kind.alias("kind"), value.alias("value"))

        return bind_once(kind, build_entity)

    def surrogate(
        self, entity: Column, seed_fn: Callable[[Column], Column], attempt: Column
    ):
        """Generate a surrogate value with the same kind and format as the entity.

        :param seed_fn: derives a seed from a string using a keyed hash.
        """
        kind, value = entity["kind"], entity["value"]
        widen_by = F.greatest(attempt - WIDEN_RANGE_ATTEMPT + 1, F.lit(0))

        def generate(seed: Column) -> Column:
            return (
                F.when(kind == "email", self._email(value, seed, seed_fn, widen_by))
                .when(kind == "ip", _fake_ip(value, seed, widen_by))
                .when(kind == "card", _fake_card_number(value, seed))
                .when(kind == "phone", _fake_phone(value, seed))
                .when(kind == "ssn", _fake_ssn(seed))
                .when(kind == "given", self._given_name(value, seed, widen_by))
                .otherwise(self._family_name(value, seed, widen_by))
            )

        return bind_once(seed_fn(F.concat_ws(":", kind, attempt, value)), generate)

    def written_like(self, mention: Column, kind: Column, surrogate: Column) -> Column:
        """Format the surrogate with the mention's separators or letter case."""
        digits = F.split(F.ltrim(surrogate, F.lit("+")), "")
        grouped = F.zip_with(
            F.split(mention, r"\d"), digits, lambda a, b: F.concat_ws("", a, b)
        )

        def match_case(letter: Column, pos: Column) -> Column:
            original = F.substr(mention, F.least(pos + 1, F.length(mention)), F.lit(1))
            return F.when(original != F.lower(original), F.upper(letter)).otherwise(
                letter
            )

        is_name = kind.isin("given", "family")
        return (
            F.when(kind.isin("ssn", "card", "phone"), F.array_join(grouped, ""))
            .when(is_name & (mention == F.upper(mention)), F.upper(surrogate))
            .when(is_name, F.initcap(surrogate))
            .otherwise(
                F.array_join(F.transform(F.split(surrogate, ""), match_case), "")
            )
        )

    @cached_property
    def _given_names(self) -> list[str]:
        return " ".join(
            names for s in self.scripts for names in s.given_names.values()
        ).split()

    def _given_name(self, value: Column, seed: Column, widen_by: Column) -> Column:
        """Pick a real name of the same script and gender, or a synthetic one after collisions."""
        cases = []
        for script in self.scripts:
            for gender, raw_names in script.given_names.items():
                names = raw_names.lower().split()
                pool = F.split(F.lit(" ".join(names)), " ")
                suffix = F.lit(script.given_endings[gender])
                synthetic = F.concat(
                    _random_syllables(script, seed, 1 + widen_by), suffix
                )
                name = F.when(
                    widen_by == 0, F.get(pool, _random_int(seed, 0, len(names)))
                ).otherwise(synthetic)
                cases.append(F.when(F.array_contains(pool, value), name))
        return F.coalesce(*cases)

    def _family_name(self, value: Column, seed: Column, widen_by: Column) -> Column:
        def generate(script: Script) -> Column:
            suffix = F.regexp_extract(
                value, f"(?:{'|'.join(script.family_endings.split())})$", 0
            )
            stem = _random_syllables(script, seed, 2 + widen_by)
            return F.concat(stem, _random_char(script.consonants, seed, -1), suffix)

        cases = (
            F.when(value.rlike(rf"^\p{{Is{s.name}}}"), generate(s))
            for s in self.scripts
        )
        return F.coalesce(*cases, generate(self.scripts[0]))

    def _email(self, value: Column, seed: Column, seed_fn, widen_by: Column) -> Column:
        """Generate an address, seeding the domain separately so each domain maps consistently."""
        domain = F.regexp_extract(value, r"@.*\.", 0)
        return F.concat(
            self._scrambled(F.substring_index(value, "@", 1), seed),
            _random_digits(seed, widen_by),
            bind_once(
                seed_fn(domain),
                lambda domain_seed: self._scrambled(domain, domain_seed),
            ),
            F.substring_index(value, ".", -1),
        )

    def _scrambled(self, text: Column, seed: Column) -> Column:
        """Replace each digit, vowel and consonant with one of the same class and script."""
        alphabets = {r"\d": string.digits}
        for script in self.scripts:
            alphabets[f"[{script.vowels}]"] = script.vowels
            alphabets[rf"\p{{Is{script.name}}}"] = script.consonants
        alphabets |= {
            rf"\p{{Is{name}}}": letters for name, letters in _UNCASED_ALPHABETS.items()
        }
        alphabets[r"\p{L}"] = string.ascii_lowercase

        def replace_char(char: Column, pos: Column) -> Column:
            cases = (
                F.when(char.rlike(pattern), chars)
                for pattern, chars in alphabets.items()
            )
            alphabet = F.coalesce(*cases, char)
            return bind_once(
                alphabet, lambda chars: _random_char(chars, seed, -1 - pos)
            )

        return F.array_join(F.transform(F.split(text, ""), replace_char), "")


def _random_int(seed: Column, pos: Column | int, n_choices: Column | int) -> Column:
    """Return a pseudorandom integer in ``[0, n_choices)``, independent for each ``pos``."""
    bits = F.substring(F.sha2(F.concat_ws(":", seed, F.lit(pos)), 256), 1, 15)
    return (F.conv(bits, 16, 10).cast("long") % n_choices).cast("int")


def _random_char(alphabet: Column | str, seed: Column, pos: Column | int) -> Column:
    alphabet = F.lit(alphabet)
    return F.substr(alphabet, _random_int(seed, pos, F.length(alphabet)) + 1, F.lit(1))


def _generate_string(count: Column, part_fn: Callable[[Column], Column]) -> Column:
    return F.array_join(
        F.transform(F.array_repeat(F.lit(0), count), lambda _, i: part_fn(i)), ""
    )


def _random_digits(seed: Column, count: Column) -> Column:
    return _generate_string(count, lambda pos: _random_char(string.digits, seed, pos))


def _random_syllables(script: Script, seed: Column, count: Column) -> Column:
    def make_syllable(pos: Column) -> Column:
        onset = _random_char(script.consonants, seed, 2 * pos)
        return F.concat(onset, _random_char(script.vowels, seed, 2 * pos + 1))

    return _generate_string(count, make_syllable)


def _fake_phone(value: Column, seed: Column) -> Column:
    country_code = F.regexp_extract(value, _COUNTRY_CODE, 0)
    trailing_digits = _random_digits(seed, F.length(value) - F.length(country_code) - 1)
    return F.concat(country_code, _random_char("23456789", seed, -1), trailing_digits)


def _fake_ssn(seed: Column) -> Column:
    """Generate an SSN, restricting the first digit to avoid area numbers that are never issued."""
    return F.concat(_random_char("1234578", seed, -1), _random_digits(seed, F.lit(8)))


def _fake_card_number(value: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number, keeping the first digit, which identifies the network."""

    def luhn_term(digit: Column, pos: Column) -> Column:
        number = digit.cast("int")
        return F.when(
            pos % 2 == 0, F.get(F.lit(_LUHN_DOUBLED_DIGITS), number)
        ).otherwise(number)

    def append_check_digit(payload: Column) -> Column:
        terms = F.transform(F.split(F.reverse(payload), ""), luhn_term)
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    return bind_once(
        F.concat(F.substring(value, 1, 1), _random_digits(seed, F.length(value) - 2)),
        append_check_digit,
    )


def _fake_ip(value: Column, seed: Column, widen_by: Column) -> Column:
    def replace_octet(octet: Column, pos: Column) -> Column:
        width = F.when(widen_by == 0, F.length(octet)).otherwise(0)
        lower_bound = F.get(F.lit([0, 0, 10, 100]), width)
        n_choices = F.get(F.lit([256, 10, 90, 156]), width)
        return (lower_bound + _random_int(seed, pos, n_choices)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")
