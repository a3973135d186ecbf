"""Pseudonymize personal data with keyed, format-preserving surrogates.

Each distinct entity in the corpus gets a candidate surrogate derived from an HMAC of its value. A candidate
that collides with a real entity's value or an already assigned surrogate is rejected and regenerated. Each
entity therefore has one surrogate across all documents and spellings, and distinct entities stay distinct.
Only the mentions are shuffled, and everything uses built-in SQL functions.
"""

import hashlib
import hmac
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    element_at,
    format_string,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    overlay,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm import entities
from riskloom.llm.documents import (
    IDENTITY_COLUMNS,
    TEXT,
    join_findings,
    identity_columns,
    let,
    unpack_with_results,
    sanitize_text,
)
from riskloom.llm.plans import look_up, estimate_broadcast_bytes, working_tables
from riskloom.plans.combine import union_all
from riskloom.plans.scratch import Store, materialize

# After this many collisions a format is considered saturated, and each further attempt adds one character.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8

# Maps a character pattern to its replacement alphabet. The first matching pattern is used.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسعفكلمن",
    r"\p{IsHebrew}": "בגדהזחלמנסרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙",
    r"\p{IsHiragana}": "あかさたなはまやらわ",
    r"\p{IsKatakana}": "アカサタナハマヤラワ",
    r"\p{IsHangul}": "가나다라마바사아자하",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# Name suffixes that indicate gender and are therefore preserved.
_GENDERED_ENDING = "(?<=..)(?:ова|ева|ина|ская|ов|ев|ин|ский|ος|ης|ας|ου|ska|ski|ová|dóttir|sson|a|o|а|я)$"

_ENTITY_KEYS = ["kind", "value"]


def _hmac(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA256 (RFC 2104)."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    for pad in (0x36, 0x5C):
        message = unhex(
            sha2(
                concat(
                    lit(bytes(byte ^ pad for byte in padded_key)),
                    message.cast("binary"),
                ),
                256,
            )
        )
    return message


def _seeded_index(seed: Column, position: Column, n_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), n_choices).cast("int")


def _randomize_preserving_format(text: Column, seed: Column) -> Column:
    """Randomize each digit, vowel and consonant within its class and script, preserving punctuation."""

    def randomize_character(character: Column, position: Column) -> Column:
        alphabets = (
            when(character.rlike(pattern), letters)
            for pattern, letters in _ALPHABETS.items()
        )
        alphabet = coalesce(*alphabets, character)
        return let(
            alphabet,
            lambda letters: letters.substr(
                _seeded_index(seed, position, length(letters)) + 1, lit(1)
            ),
        )

    return array_join(transform(split(text, ""), randomize_character), "")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .otherwise(translate(digit, "123456789", "246813579"))
            .cast("int")
        )

    return aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with ISO 7064 MOD 97-10 check digits, where each letter expands to two digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return format_string("%s%02d%s", country, 98 - remainder, account)


def _generate_ssn(seed: Column) -> Column:
    """Generate an SSN whose area, group and serial numbers are all in valid ranges."""
    parts = (
        _seeded_index(seed, lit(position), lit(max_value)) + 1
        for position, max_value in enumerate((665, 99, 9999))
    )
    return format_string("%03d%02d%04d", *parts)


def _generate_phone_number(value: Column, digits: Column, seed: Column) -> Column:
    """Generate a phone number that preserves a leading 0 or 1 (a dialling prefix) and otherwise starts with 2-9."""
    prefix = when(value.rlike("^[01]"), left(value, lit(1)))
    return overlay(
        digits,
        prefix.otherwise((_seeded_index(seed, lit(0), lit(8)) + 2).cast("string")),
        1,
    )


def _generate_ip_address(value: Column, seed: Column) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        min_value, n_choices = (
            element_at(lit(by_width), length(octet))
            for by_width in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + _seeded_index(seed, position, n_choices)).cast("string")

    return array_join(transform(split(value, r"\."), randomize_octet), ".")


def _build_given_name_mapping(key: bytes) -> Column:
    """Map each given name to the next one of the same script and gender in a keyed order, avoiding collisions."""
    successors = {}
    for names in entities.GIVEN_NAMES.values():
        cycle = sorted(
            names.lower().split(),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        successors.update(zip(cycle, cycle[1:] + cycle[:1]))
    return map_from_arrays(lit(list(successors)), lit(list(successors.values())))


def _propose_surrogates(pending: DataFrame, key: bytes, attempt: int) -> DataFrame:
    """Generate each entity's candidate ``surrogate`` for this attempt, preserving card network and IBAN country."""
    kind, value, seed, body = map(col, ("kind", "value", "seed", "body"))
    n_padding = max(0, attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1)
    to_randomize = (
        when(kind == entities.EMAIL, substring_index(value, "@", 1))
        .when(kind == entities.CARD, value.substr(lit(2), length(value) - 2))
        .when(kind == entities.IBAN, lower(substr(value, lit(5))))
        .otherwise(regexp_replace(value, _GENDERED_ENDING, ""))
    )
    padding = when(
        kind.isin(entities.EMAIL, entities.SURNAME), ("ba" * n_padding)[:n_padding]
    ).otherwise("0" * n_padding)
    seeded = pending.withColumn(
        "seed", _hmac(key, concat_ws("|", kind, value, lit(attempt)))
    )
    randomized = seeded.withColumn(
        "body", _randomize_preserving_format(concat(to_randomize, padding), seed)
    )

    host = regexp_extract(value, r"@.*\.", 0)
    domain = concat(
        _randomize_preserving_format(host, _hmac(key, host)),
        substring_index(value, ".", -1),
    )
    card_payload = concat(left(value, lit(1)), body)
    check_digit = pmod(
        _luhn_sum(value) - _luhn_sum(concat(card_payload, lit("0"))), lit(10)
    )
    surrogate = (
        when(kind == entities.EMAIL, concat(body, domain))
        .when(kind == entities.CARD, concat(card_payload, check_digit.cast("string")))
        .when(kind == entities.IBAN, _build_iban(left(value, lit(2)), upper(body)))
        .when((kind == entities.SSN) & lit(n_padding == 0), _generate_ssn(seed))
        .when(kind == entities.PHONE, _generate_phone_number(value, body, seed))
        .when(
            (kind == entities.IP_ADDRESS) & lit(n_padding == 0),
            _generate_ip_address(value, seed),
        )
        .when(
            kind == entities.GIVEN_NAME,
            _build_given_name_mapping(key)[lower(upper(value))],
        )
        .otherwise(concat(body, regexp_extract(value, _GENDERED_ENDING, 0)))
    )
    return randomized.select(*_ENTITY_KEYS, surrogate.alias("surrogate"))


def assign_surrogates(mentions: DataFrame, key: bytes, store: Store) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate`` that matches no value in ``mentions``.

    Given names are the exception: there are few of them, so they are permuted among themselves.
    """
    pending = store(mentions.select(*_ENTITY_KEYS).distinct())
    real_values = pending.select(col("value").alias("surrogate"))
    accepted = []
    is_given_name = col("kind") == entities.GIVEN_NAME
    is_reserved = col("surrogate").isin(
        [name.lower() for name in entities.ALL_GIVEN_NAMES]
    )
    for attempt in count():
        candidates = store(_propose_surrogates(pending, key, attempt))
        used_values = union_all(
            [real_values, *(df.select("surrogate") for df in accepted)]
        )
        available = candidates.filter(~is_given_name & ~is_reserved).join(
            used_values, "surrogate", "left_anti"
        )
        deduplicated = (
            available.groupBy("surrogate")
            .agg(F.min(struct(*_ENTITY_KEYS)).alias("first"))
            .select("first.*", "surrogate")
        )
        accepted.append(
            store(deduplicated.unionByName(candidates.filter(is_given_name)))
        )
        pending = store(pending.join(accepted[-1], _ENTITY_KEYS, "left_anti"))
        if pending.isEmpty():
            return union_all(accepted)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention: document identity columns, position (``place``) and ``mention, kind, value``."""

    def extract_mentions(text: Column, names: Column) -> Column:
        may_have_mentions = (size(names) > 0) | text.rlike("[0-9@]")
        return when(
            may_have_mentions,
            regexp_extract_all(text, entities.mention_pattern(names), 0),
        )

    mention_array = let(
        sanitize_text(),
        lambda text: let(
            entities.extract_name_parts(text),
            lambda names: extract_mentions(text, names),
        ),
    )
    mentions = docs.select(
        *identity_columns(), posexplode(mention_array).alias("place", "mention")
    )
    classified = mentions.withColumn("kind", entities.classify_mention(col("mention")))
    return classified.withColumn(
        "value", entities.canonicalize(col("mention"), col("kind"))
    )


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in ``text`` with surrogates, and add ``n_replaced`` and ``replaced_kinds``.

    Replaces every email address, IPv4 address, person name, and card, bank account, social security or phone
    number. Text that is null, empty or has no matches is unchanged. Duplicate rows and rows with a null id
    are processed like any other. Anyone with ``key`` can test guesses of the original values. The key is
    embedded in the query plan, so treat the event logs as being as sensitive as the data.
    """
    with working_tables(docs.sparkSession) as store:
        mentions = store(find_mentions(docs))
        surrogates = assign_surrogates(mentions, key, store)
        n_bytes = estimate_broadcast_bytes(
            surrogates, octet_length("value") + octet_length("surrogate")
        )
        replacement = entities.format_like_mention(
            *map(col, ("surrogate", "mention", "kind"))
        ).alias("replacement")
        edits = (
            look_up(
                mentions,
                surrogates,
                n_bytes,
                _ENTITY_KEYS,
                spread_by=IDENTITY_COLUMNS[0],
            )
            .select(
                *IDENTITY_COLUMNS, struct("place", "kind", replacement).alias("edit")
            )
            .groupBy(*IDENTITY_COLUMNS)
            .agg(sort_array(collect_set("edit")).alias("edits"))
        )
        edits = materialize(edits, "edits")

    def apply_edits(text: Column) -> Column:
        segments = split(
            text, entities.mention_pattern(entities.extract_name_parts(text))
        )
        return array_join(
            zip_with(
                segments,
                "edits.replacement",
                lambda segment, surrogate: concat_ws("", segment, surrogate),
            ),
            "",
        )

    is_edited = col("edits").isNotNull()
    results = struct(
        when(is_edited, let(sanitize_text(f"row.{TEXT}"), apply_edits))
        .otherwise(col("row")[TEXT])
        .alias(TEXT),
        when(is_edited, size("edits")).otherwise(0).cast("bigint").alias("n_replaced"),
        coalesce(sort_array(array_distinct("edits.kind")), array()).alias(
            "replaced_kinds"
        ),
    )
    return unpack_with_results(
        join_findings(docs, edits, 2 * octet_length(to_json("edits"))), results
    )
