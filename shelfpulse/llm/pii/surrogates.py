"""Column expressions to normalize PII mentions, generate surrogates and format them for replacement.

An identity is the normalized value shared by all mentions of an entity, such as a number without
separators or a lowercased email address. Surrogates are generated per identity and formatted per mention.
"""

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse.llm.pii import names
from shelfpulse.llm.pii.detection import KEY_PREFIX, STREET_WORD

# After this many collisions, each retry adds a digit to the surrogate (or a syllable to a name).
FORMAT_PRESERVING_ATTEMPTS = 12
NAME_LIST_ATTEMPTS = 3
# Phone numbers are matched on their trailing digits, which do not depend on the country or trunk prefix.
PHONE_DIGITS = 9

_DIGITS = "0123456789"
_CONSONANTS = "bcdfghjklmnprstvwz"
_VOWELS = "aeiou"
# Replacement alphabet for each character class. Unmatched characters are left unchanged.
_ALPHABETS = {
    r"\p{N}": _DIGITS,
    "(?i)[aeiou]": _VOWELS,
    r"\p{IsCyrillic}": "абвгдезиклмнопрстуя",
    r"\p{IsGreek}": "αβγδεηικλμνοπρστυω",
    r"\p{IsArabic}": "ابتجحدرسعفكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחילמנסרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमयरलवसह",
    r"\p{IsHiragana}": "あいうかきこさしたとなのまみらり",
    r"\p{IsKatakana}": "アイウカキコサシタトナノマミラリ",
    r"\p{IsHangul}": "가나다라마바사아자차하민수영준",
    r"\p{IsHan}": "山水木金土日月明华文安平林海云",
    r"\p{L}": _CONSONANTS,
}
_HEX_ALPHABETS = {r"\d": _DIGITS, r"\p{XDigit}": "abcdef"}
_SEPARATOR = "[^A-Za-z0-9]"
_TOP_LEVEL_DOMAIN = r"\.[^.]+$"


def normalize_mention(kind: Column, mention: Column) -> Column:
    national_digits = F.regexp_replace(mention, r"^\+\d{1,3}(?=\D)|\D", "")
    return (
        F.when(
            kind == "email", F.lower(F.regexp_replace(mention, _TOP_LEVEL_DOMAIN, ""))
        )
        .when(kind == "ipv6", F.lower(mention))
        .when(kind == "phone", F.right(national_digits, F.lit(PHONE_DIGITS)))
        .when(kind.isin("card", "iban"), F.regexp_replace(mention, _SEPARATOR, ""))
        .otherwise(mention)
    )


def derive_seed(key: str, kind: Column, identity: Column, attempt: Column) -> Column:
    """Derive a deterministic seed for one attempt. Without ``key`` it is indistinguishable from random."""
    prefix = F.lit(hashlib.sha256(key.encode()).hexdigest())
    return F.sha2(F.concat_ws("/", prefix, attempt.cast("string"), kind, identity), 256)


def generate_surrogate(
    kind: Column, identity: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a surrogate that preserves kind, format, script and gender, with valid check digits."""
    prefix = F.when(
        kind == "secret", F.regexp_extract(identity, f"^{KEY_PREFIX}", 0)
    ).otherwise("")
    body = F.substr(identity, F.length(prefix) + 1)
    is_hex = kind.isin("secret", "ipv6") & body.rlike(r"^[\p{XDigit}:-]+$")
    randomized = F.when(is_hex, _randomize_chars(body, seed, _HEX_ALPHABETS)).otherwise(
        _randomize_chars(body, seed, _ALPHABETS)
    )
    base_surrogate = (
        F.when(kind == "ipv4", _generate_ipv4(identity, seed))
        .when(
            kind == "card",
            _let(randomized, lambda digits: _generate_card_number(identity, digits)),
        )
        .when(
            kind == "iban",
            _let(randomized, lambda chars: _generate_iban(identity, chars)),
        )
        .when(kind == "street", _generate_street_address(identity, randomized))
        .otherwise(F.concat(prefix, randomized))
    )
    collision_suffix = _repeat(
        attempt + 1 - FORMAT_PRESERVING_ATTEMPTS,
        lambda n: _random_char(F.lit(_DIGITS), seed, -1 - n),
    )
    return F.when(
        kind.isin(*names.NAME_KINDS), _generate_name(kind, identity, seed, attempt)
    ).otherwise(F.concat(base_surrogate, collision_suffix))


def format_surrogate(
    kind: Column, mention: Column, identity: Column, surrogate: Column
) -> Column:
    """Apply the separators, prefix and casing of ``mention`` to ``surrogate``."""
    cased = F.array_join(
        F.zip_with(F.split(surrogate, ""), F.split(mention, ""), _match_case), ""
    )
    return (
        F.when(
            kind == "email",
            F.concat(cased, F.regexp_extract(mention, _TOP_LEVEL_DOMAIN, 0)),
        )
        .when(kind == "ipv6", cased)
        .when(
            kind.isin("phone", "card", "iban"),
            _fill_template(surrogate, mention, F.length(identity)),
        )
        .otherwise(surrogate)
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), func)[0]


def _random_int(upper_bound: Column, seed: Column, index: Column) -> Column:
    return F.pmod(F.xxhash64(seed, index), upper_bound).cast("int")


def _random_char(alphabet: Column, seed: Column, index: Column) -> Column:
    return F.substring(alphabet, _random_int(F.length(alphabet), seed, index) + 1, 1)


def _repeat(times: Column, make_part: Callable[[Column], Column]) -> Column:
    return F.array_join(
        F.transform(F.array_repeat(F.lit(0), times), lambda _, n: make_part(n)), ""
    )


def _match_case(character: Column, model: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(character)).otherwise(character)


def _randomize_chars(
    value: Column, seed: Column, alphabets: Mapping[str, str]
) -> Column:
    def replace_char(character: Column, index: Column) -> Column:
        alphabet = F.coalesce(
            *(
                F.when(character.rlike(pattern), letters)
                for pattern, letters in alphabets.items()
            )
        )
        return _match_case(
            _random_char(F.coalesce(alphabet, character), seed, index), character
        )

    return F.array_join(F.transform(F.split(value, ""), replace_char), "")


def _fill_template(chars: Column, template: Column, count: Column) -> Column:
    """Replace the last ``count`` alphanumerics in ``template`` with ``chars``, appending any left over."""

    def fill_char(original: Column, index: Column) -> Column:
        remaining = F.length(
            F.regexp_replace(F.substr(template, index + 2), _SEPARATOR, "")
        )
        return F.when(
            original.rlike(_SEPARATOR) | (remaining >= count), original
        ).otherwise(F.substring(chars, count - remaining, 1))

    return F.concat(
        F.array_join(F.transform(F.split(template, ""), fill_char), ""),
        F.substr(chars, count + 1),
    )


def _generate_ipv4(identity: Column, seed: Column) -> Column:
    def generate_octet(original: Column, index: Column) -> Column:
        lower_bound, range_size = (
            F.lit(by_length)[F.length(original) - 1]
            for by_length in ([0, 10, 100], [10, 90, 156])
        )
        return (lower_bound + _random_int(range_size, seed, index)).cast("string")

    return F.array_join(F.transform(F.split(identity, r"\."), generate_octet), ".")


def _generate_street_address(identity: Column, randomized: Column) -> Column:
    """Restore the original street type in ``randomized`` and ensure the house number has no leading zero."""
    street_type = F.regexp_extract(identity, STREET_WORD, 0)
    position = F.regexp_instr(identity, F.lit(STREET_WORD))
    return F.regexp_replace(
        F.overlay(randomized, street_type, position), r"(?<!\d)0", "1"
    )


def _generate_card_number(identity: Column, digits: Column) -> Column:
    """Build a card number from ``digits``, keeping the leading network digit and adding a Luhn check digit."""
    body = F.concat(F.substring(identity, 1, 1), F.substr(digits, F.lit(3)))

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, _DIGITS, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(body), ""), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def _generate_iban(identity: Column, chars: Column) -> Column:
    """Build an IBAN with the original country code, ISO 7064 check digits and an account from ``chars``."""
    country = F.substring(identity, 1, 2)
    account = F.substr(chars, F.lit(5))
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""),
        F.lit(0),
        lambda acc, char: F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int")
        % 97,
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)


def _generate_name(
    kind: Column, identity: Column, seed: Column, attempt: Column
) -> Column:
    """Sample from the name lists. After repeated collisions, prepend syllables to keep the gendered ending."""
    is_female = (kind == names.FEMALE) | (kind != names.MALE) & identity.rlike(
        names.FEMALE_ENDING
    )

    def select_by_script(
        latin: Column | str, cyrillic: Column | str, greek: Column | str
    ) -> Column:
        is_cyrillic = identity.rlike(r"\p{IsCyrillic}")
        is_greek = identity.rlike(r"\p{IsGreek}")
        return F.when(is_cyrillic, cyrillic).when(is_greek, greek).otherwise(latin)

    def select_pool(names_by_script: Mapping[str, Mapping[str, str]]) -> Column:
        pools = (names_by_script[script] for script in ("Latin", "Cyrillic", "Greek"))
        return select_by_script(
            *(
                F.when(is_female, pool[names.FEMALE]).otherwise(pool[names.MALE])
                for pool in pools
            )
        )

    pool = F.split(
        F.when(kind == names.FAMILY, select_pool(names.FAMILY_NAMES)).otherwise(
            select_pool(names.GIVEN_NAMES)
        ),
        " ",
    )
    stem = _let(
        pool,
        lambda choices: choices[_random_int(F.array_size(choices), seed, F.lit(-1))],
    )
    consonants = select_by_script(_CONSONANTS, "бвгдзклмнпрст", "βγδκλμνπρστ")
    vowels = select_by_script(_VOWELS, "аеиоу", "αεηιο")
    syllables = _repeat(
        attempt + 1 - NAME_LIST_ATTEMPTS,
        lambda n: F.concat(
            _random_char(consonants, seed, 2 * n), _random_char(vowels, seed, 2 * n + 1)
        ),
    )
    return F.initcap(F.concat(syllables, stem))
