"""Recognising personal data in text, with built-in functions only.

A *mention* is a piece of text. Its *entity* is a kind and a value that is the same however the
mention is written, so that ``+1 (212) 555-0100`` and ``212.555.0100`` are one telephone number.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_except,
    array_join,
    coalesce,
    concat,
    conv,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from yardbook.llm.expressions import bind, constant_array

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Hannah Helen
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie
        Mary Monika Nathalie Olivia Patricia Sabine Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Alejandro Andreas Andrew Antonio Bob Carlos Charles Christopher Daniel David François George
        Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael
        Miguel Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

# Forms of address, after which any capitalised word is a name.
_TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Phrases by which people introduce themselves, after which the same holds.
_INTRODUCTIONS = ["[Mm]y name is", "[Ii]ch heiße", "[Jj]e m['’]appelle", "[Mm]e llamo"]

# The length of an international bank account number, by country.
_IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "CZ": 24,
    "DE": 22,
    "DK": 18,
    "ES": 24,
    "FI": 18,
    "FR": 27,
    "GB": 22,
    "GR": 27,
    "IE": 22,
    "IT": 27,
    "LU": 20,
    "NL": 18,
    "NO": 15,
    "PL": 28,
    "PT": 25,
    "SE": 24,
}

# Endings of family names that show gender. The stem before them is the entity.
_SURNAME_SUFFIX_PATTERN = (
    r"(?<=..)(?:ov[aá]?|sk[iay]|(?:ов|ев|ин)а?|ск(?:ий|ая)|ο[ςυ]|[ηα]ς?)$"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"\p{XDigit}"
_HEX_GROUP = rf"(?::{_HEX}{{1,4}})"
_NUMBER_PATTERNS = {
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}",
    "card": r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+[1-9]\d{0,2}(?:[ -]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
    ),
}
_CODE_PATTERNS = {
    "iban": "|".join(
        rf"{country}\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for country, length in _IBAN_LENGTHS.items()
    ),
    # Only global, unique local and link-local addresses, so that ``face::add`` is left to C++.
    "ipv6": (
        rf"(?i:[23]{_HEX}{{3}}|f[cd]{_HEX}{{2}}|fe80)"
        rf"(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}})"
    ),
    "mac": rf"{_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})",
}
_ANY_CODE_PATTERN = (
    rf"(?=[A-Z]{{2}}\d|{_HEX}{{2,4}}+[:-])(?<![\p{{L}}\d])"
    rf"(?:{'|'.join(_CODE_PATTERNS.values())})(?![\p{{L}}\d])"
)
_EMAIL_PATTERN = r"[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,63}"
_ANY_NUMBER_PATTERN = (
    rf"(?=[\d+(])(?<![\p{{L}}\d])(?:{'|'.join(_NUMBER_PATTERNS.values())})(?!\.?\d)"
)
_ANY_EMAIL_PATTERN = rf"(?<![\p{{L}}\p{{N}}._%+-]){_EMAIL_PATTERN}"
_DIAL_PREFIX_PATTERN = r"^(?:\+[17]|\+\d{2,3}(?=\D)|\+\d\d|1(?=\D)|\(?0)"

_NAME_PATTERN = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,3}"
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
_PERSON_PATTERN = (
    r"(?=\p{Lu})(?:(?=\p{Lu}\p{Ll}++\.? \p{Lu})(?<!\p{L})"
    rf"(?:(?:{'|'.join(_TITLES)})\.? {_NAME_PATTERN}(?: {_NAME_PATTERN})?"
    rf"|{_GIVEN_NAME_PATTERN}(?: {_GIVEN_NAME_PATTERN}| \p{{Lu}}\.)? {_NAME_PATTERN})"
    rf"|(?<=(?:{'|'.join(_INTRODUCTIONS)}) ){_NAME_PATTERN}(?: {_NAME_PATTERN}){{0,2}})"
)


def may_contain_pii(text: Column) -> Column:
    """False only for a text without personal data. Cheap tests spare most texts the patterns."""
    return coalesce(
        (text.contains("@") & text.rlike(_ANY_EMAIL_PATTERN))
        | (text.rlike("[0-9]") & text.rlike(_ANY_NUMBER_PATTERN))
        | (text.rlike("[0-9:-]") & text.rlike(_ANY_CODE_PATTERN))
        | text.rlike(_PERSON_PATTERN),
        lit(False),
    )


def build_mention_pattern(text: Column) -> Column:
    """A pattern for all mentions in this text.

    A name is recognised after a title, an introduction or a known given name. Its words then count
    wherever they stand in the same text, so a later bare surname is caught too.
    """
    people = array_join(regexp_extract_all(text, lit(_PERSON_PATTERN), 0), " ")
    names = array_except(
        regexp_extract_all(people, lit(_NAME_PATTERN), 0), constant_array(_TITLES)
    )
    choices = array_join(array_append(sort_array(names, asc=False), "(?!)"), "|")
    opening = rf"{_ANY_EMAIL_PATTERN}|{_ANY_CODE_PATTERN}|{_ANY_NUMBER_PATTERN}|(?=\p{{Lu}})(?<!\p{{L}})(?:"
    return concat(lit(opening), choices, lit(r")(?!\p{L})"))


def classify_mention(mention: Column) -> Column:
    """The kind of a mention. A mistyped card number fails its check, but is still private."""
    kind = when(mention.contains("@"), "email")
    for name, pattern in (_NUMBER_PATTERNS | _CODE_PATTERNS).items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), name)
    return kind.when(is_given_name(mention), "given").otherwise("family")


def normalise_mention(mention: Column, kind: Column) -> Column:
    """What identifies the entity behind a mention of that kind."""
    return (
        when(kind == "email", lower(mention))
        .when(
            kind == "phone",
            extract_digits(regexp_replace(mention, _DIAL_PREFIX_PATTERN, "")),
        )
        .when(kind.isin("card", "ssn"), extract_digits(mention))
        .when(kind == "iban", translate(mention, " ", ""))
        .when(kind.isin("ipv6", "mac"), lower(translate(mention, "-", ":")))
        .when(kind == "family", regexp_replace(mention, _SURNAME_SUFFIX_PATTERN, ""))
        .otherwise(mention)
    )


def is_given_name(word: Column) -> Column:
    """Whether the word is one of ``GIVEN_NAMES``."""
    return array_contains(constant_array(ALL_GIVEN_NAMES), word)


def extract_digits(text: Column) -> Column:
    """The text without anything but its digits."""
    return regexp_replace(text, r"\D", "")


def iban_remainder(account: Column) -> Column:
    """The checksum of a bank account number without spaces, which is 1 if the number is valid."""

    def step(remainder: Column, character: Column) -> Column:
        shift = when(character.between("0", "9"), 10).otherwise(100)
        return (remainder * shift + conv(character, 36, 10).cast("int")) % 97

    rotated = regexp_replace(account, "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), step)


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number, which is a multiple of ten if the number is valid."""

    def term(digit: Column, place: Column) -> Column:
        return bind(
            digit.cast("int") * (1 + place % 2), lambda n: n - 9 * (n > 9).cast("int")
        )

    terms = transform(split(reverse(digits), ""), term)
    return aggregate(terms, lit(0), lambda total, number: total + number)
