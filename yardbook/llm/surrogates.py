"""Keyed, format-preserving PII pseudonymisation using only built-in Spark functions.

Each distinct entity in the corpus gets a surrogate derived from an HMAC of its value. Candidates
that collide with a real entity or another entity's surrogate are regenerated, so the mapping is
one-to-one. Documents without PII are neither checkpointed nor shuffled.
"""

import hashlib
import hmac
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    greatest,
    initcap,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from yardbook.llm import personal_data
from yardbook.llm.expressions import bind, constant_array
from yardbook.llm.tables import read_documents
from yardbook.operators.joins import lookup_join
from yardbook.workspace import checkpoint, checkpoint_with_metrics

KEY_SETTING = "spark.yardbook.surrogateSecret"

# For demos only: anyone who knows the key can run a dictionary attack on the original values.
_DEMO_KEY = "yardbook demonstration key"

_MAX_DRAWS = 24
# A surrogate may widen each time this many attempts fail, as its format is running out of values.
_DRAWS_PER_WIDTH = 3

# Consonants and vowels for synthetic names. None of them can start a gendered suffix.
_LETTERS_BY_SCRIPT = {
    "Latin": ("bdfglmnprtz", "aeiou"),
    "Cyrillic": ("бгдзлмпртш", "аеиоу"),
    "Greek": ("βγδζκλμπρτ", "αειο"),
}

_HEX_DIGITS = "0123456789abcdef"

Draw = Callable[[Column | int, Column | int], Column]


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its PII replaced, along with the replacement count."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(docs, get_session_key(spark))


def get_session_key(spark: SparkSession) -> str:
    """Return the key configured under ``KEY_SETTING``, falling back to the public demo key."""
    return spark.conf.get(KEY_SETTING, _DEMO_KEY)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymise the full ``text`` and add or replace ``n_replaced``, preserving other columns.

    Email, IP and MAC addresses and phone, card, bank account and social security numbers keep
    their format. Names keep their script and gender. Each entity maps to one surrogate across the
    table, although different abbreviations of an IPv6 address count as separate entities.

    Null or empty text is unchanged. No id column is required; duplicate rows are preserved and get
    identical text. Empty input returns an empty result.
    """
    packed = docs.select(struct("*").alias("row"))
    text = col("row.text").cast("string")
    may_have_pii = personal_data.may_contain_pii(text)

    flagged_docs = packed.filter(may_have_pii).withColumn(
        "pattern", personal_data.build_mention_pattern(text)
    )
    flagged_docs = checkpoint(
        flagged_docs.select(
            monotonically_increasing_id().alias("row_no"),
            col("row").withField("text", lit(None).cast("string")).alias("row"),
            split(text, col("pattern")).alias("gaps"),
            regexp_extract_all(text, col("pattern"), 0).alias("mentions"),
        )
    )
    mention, kind = col("mention"), col("kind")
    mentions = checkpoint(
        flagged_docs.select("row_no", posexplode("mentions").alias("place", "mention"))
        .withColumn("kind", personal_data.classify_mention(mention))
        .withColumn("value", personal_data.normalise_mention(mention, kind))
    )
    surrogates = assign_surrogates(mentions.select("kind", "value"), key)
    formatted = _match_mention_format(mention, kind, col("value"), col("surrogate"))
    replacements = (
        lookup_join(mentions, surrogates, ["kind", "value"])
        .groupBy("row_no")
        .agg(collect_list(struct("place", formatted.alias("written"))).alias("changes"))
    )
    sorted_replacements = sort_array(coalesce("changes", array()))["written"]
    parts = zip_with(
        "gaps",
        sorted_replacements,
        lambda gap, surrogate: concat_ws("", gap, surrogate),
    )
    rewritten = lookup_join(
        flagged_docs.drop("mentions"), replacements, ["row_no"], "left"
    ).select(_build_result_struct(array_join(parts, ""), size("gaps") - 1))
    return (
        packed.filter(~may_have_pii)
        .select(_build_result_struct(text, lit(0)))
        .union(rewritten)
        .select("row.*")
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value`` pair.

    Given names are permuted within their script and gender. All other surrogates differ from
    every real value of their kind. If two entities collide, the smaller value keeps the surrogate.
    """
    is_given_name = col("kind") == "given"
    value = col("value")
    entities, metrics = checkpoint_with_metrics(
        entities.distinct(), open=count_if(~is_given_name)
    )
    assigned_dfs = [
        entities.filter(is_given_name).withColumn(
            "surrogate", _given_name_mapping(key)[value]
        )
    ]
    pending = entities.filter(~is_given_name)
    num_pending = metrics["open"]
    reserved = pending.select("kind", value.alias("surrogate"))

    for attempt in range(_MAX_DRAWS):
        seed = _hmac(key, concat_ws(":", "kind", lit(attempt), "value"))
        candidates = pending.withColumn(
            "surrogate", _candidate_surrogate(seed, attempt // _DRAWS_PER_WIDTH)
        )
        accepted, metrics = checkpoint_with_metrics(
            candidates.unionByName(reserved, allowMissingColumns=True)
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"), bool_or(value.isNull()).alias("taken"))
            .filter(~col("taken") & ~personal_data.is_given_name(col("surrogate")))
            .select("kind", "value", "surrogate"),
            count=F.count("*"),
        )
        assigned_dfs.append(accepted)
        num_pending -= metrics["count"]
        if not num_pending:
            return reduce(DataFrame.union, assigned_dfs)
        pending = checkpoint(pending.join(accepted, ["kind", "value"], "left_anti"))
        reserved = reserved.union(accepted.select("kind", "surrogate"))
    raise RuntimeError(
        f"{num_pending} entities found no free surrogate in {_MAX_DRAWS} draws."
    )


def _build_result_struct(text: Column, num_replaced: Column) -> Column:
    row = (
        col("row")
        .withField("text", text)
        .withField("n_replaced", num_replaced.cast("bigint"))
    )
    return row.alias("row")


def _hmac(key: str, message: Column) -> Column:
    """Compute the hex-encoded HMAC-SHA-256 of ``message``."""
    secret = key.encode()
    secret = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in secret)) for pad in (0x36, 0x5C)
    )
    digest = sha2(concat(inner_key, message.cast("binary")), 256)
    return sha2(concat(outer_key, unhex(digest)), 256)


def _given_name_mapping(key: str) -> Column:
    """Map each given name to the next one of the same script and gender, in cyclic HMAC order."""
    pairs = []
    for names in personal_data.GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        pairs += zip(cycle, [*cycle[1:], cycle[0]])
    return map_from_arrays(*map(constant_array, zip(*pairs)))


def _candidate_surrogate(seed: Column, extra_width: int) -> Column:
    """Generate a surrogate for the row's entity, widened by ``extra_width`` where supported."""
    kind, value = col("kind"), col("value")

    def generate_surrogate(digest: Column) -> Column:
        def rand_int(position: Column | int, upper_bound: Column | int) -> Column:
            return pmod(xxhash64(digest, lit(position)), lit(upper_bound)).cast("int")

        return (
            when(kind == "email", _fake_email(value, rand_int, extra_width))
            .when(kind == "ip", _fake_ipv4_address(value, rand_int, extra_width))
            .when(kind == "family", _fake_surname_stem(value, rand_int, extra_width))
            .when(kind == "card", _fake_card_number(value, rand_int))
            .when(kind == "iban", _fake_bank_account(value, rand_int))
            .when(kind == "ipv6", _fake_ipv6_address(value, rand_int, extra_width))
            .when(kind == "mac", _randomise_chars(value, rand_int, _HEX_DIGITS))
            # No real social security number begins with 9.
            .when(
                kind == "ssn",
                concat(lit("9"), _random_digits(lit(8 + extra_width), rand_int)),
            )
            .otherwise(_fake_phone_number(value, rand_int, extra_width))
        )

    return bind(seed, generate_surrogate)


def _random_digits(count: Column, rand_int: Draw) -> Column:
    digits = transform(
        sequence(lit(1), count), lambda position: rand_int(position, 10).cast("string")
    )
    return array_join(digits, "")


def _random_char(alphabet: str, position: Column, rand_int: Draw) -> Column:
    return substring(lit(alphabet), 1 + rand_int(position, len(alphabet)), 1)


def _randomise_chars(template: Column, rand_int: Draw, *alphabets: str) -> Column:
    """Replace each character found in one of ``alphabets`` with a random one from that alphabet."""

    def randomise_char(char: Column, position: Column) -> Column:
        cases = (
            when(lit(chars).contains(char), _random_char(chars, position, rand_int))
            for chars in alphabets
        )
        return coalesce(*cases, char)

    return array_join(transform(split(template, ""), randomise_char), "")


def _fake_bank_account(value: Column, rand_int: Draw) -> Column:
    """Generate an IBAN with the same country and letter/digit layout, and valid check digits."""
    country = substring(value, 1, 2)

    def build_iban(bban: Column) -> Column:
        check_digits = 98 - personal_data.iban_remainder(
            concat(country, lit("00"), bban)
        )
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), bban)

    original_bban = substr(value, lit(5))
    return bind(
        _randomise_chars(
            original_bban, rand_int, string.digits, string.ascii_uppercase
        ),
        build_iban,
    )


def _fake_ipv6_address(value: Column, rand_int: Draw, extra_width: int) -> Column:
    """Randomise an IPv6 address except its first group, which reveals only scope or registry."""
    template = lit(":0000" * 7) if extra_width else substr(value, lit(5))
    return concat(
        substring(value, 1, 4), _randomise_chars(template, rand_int, _HEX_DIGITS)
    )


def _fake_card_number(value: Column, rand_int: Draw) -> Column:
    """Generate a card number with the same network prefix, length and Luhn validity."""
    payload = concat(
        substring(value, 1, 2), _random_digits(length(value) - 3, rand_int)
    )
    checksum_diff = personal_data.luhn_sum(value) - personal_data.luhn_sum(
        concat(payload, lit("0"))
    )
    return concat(payload, pmod(checksum_diff, lit(10)))


def _fake_phone_number(value: Column, rand_int: Draw, extra_width: int) -> Column:
    """Generate a phone number whose area code and exchange do not start with 0 or 1."""

    def random_digit(position: Column, _: int) -> Column:
        return when(position.isin(1, 4), 2 + rand_int(position, 8)).otherwise(
            rand_int(position, 10)
        )

    return _random_digits(length(value) + extra_width, random_digit)


def _fake_ipv4_address(value: Column, rand_int: Draw, extra_width: int) -> Column:
    def randomise_octet(octet: Column, position: Column) -> Column:
        by_width = array(
            1 + rand_int(position, 9),
            10 + rand_int(position, 90),
            100 + rand_int(position, 155),
        )
        return (
            1 + rand_int(position, 254) if extra_width else by_width[length(octet) - 1]
        ).cast("string")

    return array_join(transform(split(value, r"\."), randomise_octet), ".")


def _fake_email(value: Column, rand_int: Draw, extra_width: int) -> Column:
    """Generate an email address with the same letter/digit layout under an undeliverable domain."""

    def randomise_char(char: Column, position: Column) -> Column:
        cases = when(
            char.rlike(r"\p{N}"), _random_char(string.digits, position, rand_int)
        )
        for script in ("Cyrillic", "Greek"):
            letters = "".join(_LETTERS_BY_SCRIPT[script])
            cases = cases.when(
                char.rlike(rf"\p{{Is{script}}}"),
                _random_char(letters, position, rand_int),
            )
        latin_char = _random_char(string.ascii_lowercase, position, rand_int)
        return cases.when(char.rlike(r"\p{L}"), latin_char).otherwise(char)

    template = concat(
        lit("xx" * extra_width), regexp_extract(value, r"^[^@]*@[^.]*", 0)
    )
    address = array_join(transform(split(template, ""), randomise_char), "")
    return concat(address, lit(".example.org"))


def _fake_surname_stem(value: Column, rand_int: Draw, extra_width: int) -> Column:
    """Generate a similar-length stem of alternating consonants and vowels in the same script."""
    positions = sequence(
        lit(0), 2 * (greatest(floor(length(value) / 2), lit(2)) + extra_width)
    )

    def build_stem(consonants: str, vowels: str) -> Column:
        def random_letter(position: Column) -> Column:
            vowel = _random_char(vowels, position, rand_int)
            return when(
                position % 2 == 0, _random_char(consonants, position, rand_int)
            ).otherwise(vowel)

        return initcap(array_join(transform(positions, random_letter), ""))

    script_cases = (
        when(
            value.rlike(rf"^\p{{Is{script}}}"), build_stem(*_LETTERS_BY_SCRIPT[script])
        )
        for script in ("Cyrillic", "Greek")
    )
    return coalesce(*script_cases, build_stem(*_LETTERS_BY_SCRIPT["Latin"]))


def _match_mention_format(
    mention: Column, kind: Column, value: Column, surrogate: Column
) -> Column:
    """Format the surrogate with the mention's dialling prefix, separators, case or suffix."""

    def replace_digit(char: Column, position: Column) -> Column:
        digits_after = length(
            personal_data.extract_digits(substr(mention, position + 2))
        )
        digit_position = length(value) - digits_after
        is_replaced = char.between("0", "9") & (digit_position > 0)
        return when(is_replaced, substring(surrogate, digit_position, 1)).otherwise(
            char
        )

    def match_case(text: Column) -> Column:
        is_upper = (mention == upper(mention)) & (mention != lower(mention))
        return when(is_upper, upper(text)).otherwise(text)

    suffix_start = length(value) + 1
    spaced_iban = regexp_replace(surrogate, "(.{4})(?=.)", "$1 ")
    number = array_join(transform(split(mention, ""), replace_digit), "")
    return (
        when(kind == "family", concat(surrogate, substr(mention, suffix_start)))
        .when(
            kind.isin("phone", "card", "ssn"),
            concat(number, substr(surrogate, suffix_start)),
        )
        .when((kind == "iban") & mention.contains(" "), spaced_iban)
        .when(
            kind == "mac",
            match_case(replace(surrogate, lit(":"), mention.substr(3, 1))),
        )
        .otherwise(match_case(surrogate))
    )
