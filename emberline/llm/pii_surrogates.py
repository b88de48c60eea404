"""Generate keyed PII surrogates that preserve entity kind, gender, script and format."""

import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.llm.expressions import case_when, let, map_characters
from emberline.llm.pii_entities import GIVEN_NAMES

# After this many collisions, the format's value space is considered saturated and each further
# attempt adds one character.
FORMAT_PRESERVING_ATTEMPTS = 8

# Replacement alphabets for digits and for each script's vowels and consonants.
# Letters from any other script fall back to Latin.
_ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτ",
    r"\p{L}": "aeioulmnrst",
}

# Prefixes copied from the original value: card network, dialling code, IBAN country code and API
# key issuer.
_PRESERVED_PREFIXES = {
    "card": r"^\d",
    "phone": r"^\+(?:[17]|\d\d)",
    "iban": "^[a-z]{2}",
    "secret": "^(?:akia|gh._|sk-)",
}

# Suffixes of Slavic and Greek surnames that indicate gender.
_GENDERED_ENDING = (
    "(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|ov[aá]?|sk[ia]|[οόηήαά]ς|ο[υύ]|[ηήαά])$"
)

# Entity kinds in which spaces and punctuation are only formatting.
_GROUPED_KINDS = ("card", "iban", "phone", "ssn")
_SEPARATOR_CHARS = " ().-"


def canonicalise(kind: Column, mention: Column) -> Column:
    """Return a mention's canonical value: lowercased, with formatting separators removed."""
    stripped = F.when(
        kind.isin(*_GROUPED_KINDS), F.translate(mention, _SEPARATOR_CHARS, "")
    )
    return F.lower(stripped.otherwise(mention))


def propose_surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """Generate a candidate surrogate in canonical form, deterministically from the arguments."""
    extra_chars = max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)

    def derive_seed(*parts: Column) -> Column:
        return F.sha2(F.concat_ws("\0", F.lit(key), *parts), 256)

    def build_surrogate(seed: Column) -> Column:
        prefix_cases = [
            (kind == name, F.regexp_substr(value, F.lit(pattern)))
            for name, pattern in _PRESERVED_PREFIXES.items()
        ]
        prefix = F.coalesce(case_when(prefix_cases, ""), F.lit(""))
        domain = F.substring_index(value, "@", -1)
        suffix = case_when(
            [
                (kind == "surname", F.regexp_extract(value, _GENDERED_ENDING, 0)),
                (kind == "email", F.concat(F.lit("@"), domain)),
            ],
            "",
        )
        body = F.substr(
            F.left(value, F.length(value) - F.length(suffix)), F.length(prefix) + 1
        )
        body = _scramble(
            F.concat(F.repeat(F.left(body, F.lit(1)), extra_chars), body), seed
        )
        return let(
            F.concat(prefix, body),
            lambda candidate: case_when(
                [
                    (kind == "given_name", _surrogate_given_name(value, key)),
                    (
                        kind == "ipv4",
                        _address(value, seed, keep_widths=not extra_chars),
                    ),
                    (kind == "card", _with_luhn_digit(candidate)),
                    (kind == "iban", _with_iban_digits(candidate)),
                    (
                        kind == "email",
                        F.concat_ws(
                            "@",
                            candidate,
                            _surrogate_domain(domain, derive_seed(domain)),
                        ),
                    ),
                ],
                F.concat(candidate, suffix),
            ),
        )

    return let(derive_seed(kind, value, F.lit(attempt)), build_surrogate)


def match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the original mention's separators and capitalisation to a canonical surrogate."""

    def stripped_length(text: Column) -> Column:
        return F.length(F.translate(text, _SEPARATOR_CHARS, ""))

    def replace_non_separator(character: Column, position: Column) -> Column:
        replacement = F.substr(
            surrogate, stripped_length(F.left(mention, position + 1)), F.lit(1)
        )
        return F.when(
            F.contains(F.lit(_SEPARATOR_CHARS), character), character
        ).otherwise(replacement)

    def match_case(character: Column, position: Column) -> Column:
        original = F.substr(mention, F.least(position + 1, F.length(mention)), F.lit(1))
        return F.when(original != F.lower(original), F.upper(character)).otherwise(
            character
        )

    grouped = F.concat(
        map_characters(mention, replace_non_separator),
        F.substr(surrogate, stripped_length(mention) + 1),
    )
    formatted = F.when(kind.isin(*_GROUPED_KINDS), grouped).otherwise(surrogate)
    return map_characters(formatted, match_case)


def _random_index(seed: Column, position: Column, n_choices: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), n_choices).cast("int")


def _scramble(text: Column, seed: Column) -> Column:
    def substitute(is_hex: Column, character: Column, position: Column) -> Column:
        alphabet_cases = [
            (character.rlike(pattern), letters)
            for pattern, letters in _ALPHABETS.items()
        ]
        hex_case = (is_hex & character.between("a", "f"), "abcdef")
        return let(
            case_when([hex_case, *alphabet_cases], character),
            lambda choices: choices.substr(
                _random_index(seed, position, F.length(choices)) + 1, F.lit(1)
            ),
        )

    return let(
        text.rlike("^[0-9a-f:]*[0-9][0-9a-f:]*$"),
        lambda is_hex: map_characters(
            text, lambda character, i: substitute(is_hex, character, i)
        ),
    )


def _surrogate_given_name(name: Column, key: str) -> Column:
    """Return the next name of the same script and gender in a keyed permutation of the list."""
    name_mapping = {}
    for names in GIVEN_NAMES.values():
        permuted = sorted(
            names.lower().split(),
            key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256"),
        )
        name_mapping |= zip(permuted, permuted[1:] + permuted[:1])
    columns = (
        F.split(F.lit(" ".join(names)), " ") for names in zip(*name_mapping.items())
    )
    return F.try_element_at(F.map_from_arrays(*columns), name)


def _surrogate_domain(domain: Column, seed: Column) -> Column:
    """Scramble a domain consistently for all its addresses, preserving the top-level domain."""
    tld = F.substring_index(domain, ".", -1)
    return F.concat(
        _scramble(F.left(domain, F.length(domain) - F.length(tld)), seed), tld
    )


def _address(address: Column, seed: Column, keep_widths: bool) -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        if not keep_widths:
            return _random_index(seed, position, F.lit(256))
        bounds = F.lit([0, 10, 100, 256])
        lower = bounds[F.length(original) - 1]
        upper = bounds[F.length(original)]
        return lower + _random_index(seed, position, upper - lower)

    return F.array_join(
        F.transform(F.split(address, r"\."), generate_octet).cast("array<string>"), "."
    )


def _with_luhn_digit(number: Column) -> Column:
    def weight_digit(character: Column, position: Column) -> Column:
        product = character.cast("int") * (2 - position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    payload = F.left(number, F.length(number) - 1)
    digits = F.transform(F.split(F.reverse(payload), ""), weight_digit)
    total = F.aggregate(digits, F.lit(0), lambda acc, digit: acc + digit)
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_digits(iban: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
