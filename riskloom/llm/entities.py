"""Detect personal data (PII) with Java regular expressions, and normalize and format each entity type."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    upper,
    when,
    zip_with,
)

EMAIL = "email"
IP_ADDRESS = "ip_address"
CARD = "card"
IBAN = "iban"
SSN = "ssn"
PHONE = "phone"
GIVEN_NAME, SURNAME = "given_name", "surname"
# For these types, values that differ only in digit grouping are the same entity.
GROUPED_KINDS = (CARD, IBAN, SSN, PHONE)

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Anna Barbara Carmen Claire Elizabeth Emily Emma Jennifer Jessica Julia Laura Linda Lucía "
    "Maria Marie Mary Monika Patricia Sabine Sarah Sophie Susan",
    (
        "Latin",
        "male",
    ): "Andreas Antonio Carlos Daniel David François James Javier Jean John José Joseph Klaus "
    "Michael Paul Peter Pierre Richard Robert Thomas William Wolfgang",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Господин Госпожа".split()
# Phrases after which capitalised words are a person's name, in English, German, French, Spanish and Russian.
INTRODUCTIONS = (
    "my name is",
    "mein Name ist",
    "ich heiße",
    "je m['’]appelle",
    "me llamo",
    "меня зовут",
)

_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}_])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_MAILBOX = r"[\p{L}\p{M}\p{N}_.%+-]"

# If two patterns match at the same position, the first takes precedence. Phone matches exclude the country code.
PATTERNS = {
    EMAIL: rf"(?<!{_MAILBOX}){_MAILBOX}++@(?:[\p{{L}}\p{{N}}-]++\.){{1,8}}\p{{L}}{{2,}}+",
    IP_ADDRESS: rf"{_START}(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    CARD: rf"{_START}(?<!\d\.|\+)(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}){_END}",
    IBAN: rf"{_START}[A-Z]{{2}}\d{{2}} ?[A-Z0-9]{{4}}(?: ?\d{{4}}){{2,6}}(?: ?\d{{1,3}})?{_END}",
    SSN: rf"{_START}\d{{3}}-\d{{2}}-\d{{4}}{_END}",
    PHONE: (
        rf"(?:(?:\(\d{{3}}\) ?|{_START}\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}|{_START}\d{{3}}-\d{{4}}"
        rf"|(?<=\+\d{{1,3}}[ -])\(?\d{{1,4}}\)?(?:[ .-]?\d){{6,10}}|(?<=\+\d)\d{{8,14}}){_END}"
    ),
}

_GIVEN = f"(?:{'|'.join(ALL_GIVEN_NAMES)})"
_CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,2}"
_TITLE = f"(?:{'|'.join(TITLES)})"
_NAME_WORD = f"(?!{_TITLE}{_END}){_CAPITALISED}{_END}"
_AFTER_INTRODUCTION = rf"(?<=(?iu:{'|'.join(INTRODUCTIONS)}) )"
_PERSON = (
    rf"(?=\p{{Lu}}){_START}(?:{_TITLE}\.? |(?={_GIVEN} {_NAME_WORD})|{_AFTER_INTRODUCTION})"
    rf"((?:{_GIVEN} ){{0,3}}{_NAME_WORD}(?: {_NAME_WORD}){{0,2}})"
)


def extract_name_parts(text: Column) -> Column:
    """Extract the distinct words of person names: up to three after a title, an introduction or known given names."""
    full_names = regexp_extract_all(text, lit(_PERSON), 1)
    return array_distinct(
        flatten(transform(full_names, lambda full_name: split(full_name, " ")))
    )


def mention_pattern(names: Column) -> Column:
    """Build a regex for all entity mentions, including standalone ``names`` from :func:`extract_name_parts`."""
    name_variants = sort_array(
        concat(names, transform(names, lambda name: upper(name))), asc=False
    )
    name_pattern = concat(
        lit(f"{_START}(?:"), array_join(name_variants, "|"), lit(f"){_END}")
    )
    return concat_ws(
        "|", lit("|".join(PATTERNS.values())), when(size(names) > 0, name_pattern)
    )


def classify_mention(mention: Column) -> Column:
    full_matches = (
        when(mention.rlike(f"^(?:{PATTERNS[kind]})$"), kind)
        for kind in PATTERNS
        if kind != PHONE
    )
    is_given_name = upper(mention).isin([name.upper() for name in ALL_GIVEN_NAMES])
    return coalesce(
        *full_matches,
        when(mention.rlike(r"\d"), PHONE)
        .when(is_given_name, GIVEN_NAME)
        .otherwise(SURNAME),
    )


def canonicalize(mention: Column, kind: Column) -> Column:
    """Normalize a mention by stripping separators for ``GROUPED_KINDS`` and lower-casing all other types."""
    return when(
        kind.isin(*GROUPED_KINDS), regexp_replace(mention, "[^0-9A-Z]", "")
    ).otherwise(lower(mention))


def format_like_mention(value: Column, mention: Column, kind: Column) -> Column:
    """Apply the digit grouping or letter case of ``mention`` to a canonical value (see :func:`canonicalize`)."""
    separators = split(mention, "[0-9A-Z]")
    characters = split(value, "")
    grouped = array_join(
        zip_with(
            separators,
            characters,
            lambda separator, char: concat_ws("", separator, char),
        ),
        "",
    )
    return (
        when(kind.isin(*GROUPED_KINDS), grouped)
        .when(~mention.rlike(r"\p{Ll}"), upper(value))
        .when(kind == EMAIL, value)
        .otherwise(
            array_join(
                transform(split(value, "(?<=[-'’])"), lambda part: initcap(part)), ""
            )
        )
    )
