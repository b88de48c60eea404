"""Detect PII in text using regular expressions that run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.llm.expressions import case_when

# Common given names by script and gender. A name's surrogate comes from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Ana Anna Barbara Camille Carmen Chloé Claire Claudia Elena Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía
        Maria Marie Mary María Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan""",
    (
        "latin",
        "male",
    ): """
        Ahmed Andreas Andrew Antonio Carlos Charles Daniel David Diego François Hans Jacques James
        Javier John Joseph José Juan Jürgen Kevin Klaus Louis Luis Manuel Marco Matthew Michael
        Miguel Nicolas Omar Pablo Paul Peter Pierre Rahul Richard Robert Stefan Thomas William""",
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    (
        "greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Αθανάσιος Βασίλειος Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Χρήστος",
}

# Honorifics. A capitalised word that follows one is treated as a name.
TITLES = [
    "Dr",
    "Frau",
    "Herr",
    "Miss",
    "Mlle",
    "Mme",
    "Mr",
    "Mrs",
    "Ms",
    "Prof",
    "Sr",
    "Sra",
]

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9a-fA-F]"
_HEXTET = f"{_HEX}{{1,4}}"
_AMERICAN_PHONE = r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"

# Pattern for each entity kind; the first match takes precedence. All quantifiers are bounded, which
# keeps matching linear in the text length. Card numbers match even with an invalid check digit.
FORMATS = {
    "email": r"[\p{LC}\d][\p{LC}\d._%+-]{0,127}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    "ipv4": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": rf"{_AMERICAN_PHONE}|\+(?!1[ .-]{_AMERICAN_PHONE})\d(?:[ -]?\(?\d\)?){{7,14}}(?!\.\d)",
    "secret": rf"{_HEX}{{32,128}}+|AKIA[A-Z\d]{{16}}|(?:gh[oprsu]_|sk-)[A-Za-z\d]{{20,128}}+",
}

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(_ALL_GIVEN_NAMES)})"
_CAPITALISED_WORD_PATTERN = (
    r"\p{Lu}(?:'\p{Lu})?\p{Ll}\p{LC}{0,30}(?:-\p{Lu}\p{Ll}{1,30})?"
)
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\b"
_PERSON_PATTERN = rf"(?=\p{{Lu}})(?:{_TITLE_PATTERN}\.?|{_GIVEN_NAME_PATTERN}) (?:{_GIVEN_NAME_PATTERN} )?(?!{_TITLE_PATTERN}){_CAPITALISED_WORD_PATTERN}"
_OPEN = r"(?<![\p{LC}\d])(?:"
_CLOSE = r")(?![\p{LC}\d])"


def has_mention(text: Column) -> Column:
    return text.rlike(_OPEN + "|".join([*FORMATS.values(), _PERSON_PATTERN]) + _CLOSE)


def extract_names(text: Column) -> Column:
    """Extract the distinct name parts of people mentioned with a title or by full name."""
    people = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_OPEN + _PERSON_PATTERN + _CLOSE), 0)
    )
    parts = F.flatten(F.transform(people, lambda person: F.split(person, r"\.? ")))
    # Sort descending so that the regex tries a hyphenated name before its first half.
    return F.sort_array(F.array_except(parts, F.lit(TITLES)), asc=False)


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches all ``FORMATS`` and ``names``, even standalone or in uppercase."""
    names_pattern = F.concat(
        F.lit(r"|(?=\p{Lu})(?iu:"), F.array_join(names, "|"), F.lit(")")
    )
    formats_pattern = F.lit(_OPEN + "|".join(FORMATS.values()))
    return F.concat(
        formats_pattern,
        F.when(F.size(names) > 0, names_pattern).otherwise(""),
        F.lit(_CLOSE),
    )


def classify_mention(mention: Column) -> Column:
    format_cases = [
        (mention.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in FORMATS.items()
    ]
    is_given_name = F.lower(mention).isin([name.lower() for name in _ALL_GIVEN_NAMES])
    return case_when([*format_cases, (is_given_name, "given_name")], "surname")
