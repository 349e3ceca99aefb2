"""Column expressions that generate PII surrogates of the same type, gender, script and format."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.llm.personal_data import GIVEN_NAMES, API_KEY_PREFIX

# Lowercase letters by script. Letters from any other script are replaced with Latin ones.
ALPHABETS = {
    "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
    "greek": "αβγδεζηθικλμνξοπρστυφχψω",
    "han": "王李张刘陈杨黄赵周吴明华文安平",
}

# A family name consists of a stem, any infix syllables needed to avoid collisions, and a suffix.
FAMILY_NAME_PARTS = {
    "latin": (
        "Al Ash Bar Bel Brad Cal Car Dal Dun El Fair Gar Hal Har Kel Lan Mar Nor Red Stan Wal Win",
        "ba be da den der ga ken la len ling ma mer na ra ren ri sa ter ve win",
        "berg by dale field ford ham ley man mont sen son ston ton wood worth",
    ),
    "cyrillic": (
        "Бел Вол Гор Дуб Жар Зим Кар Лап Мак Нов Пол Руд Сок Тар Фом",
        "ак ан ар ен ер ик ил ин он ор уш ят",
        "ов ин ков нов",
    ),
    "greek": (
        "Αλεξ Βασιλ Γαλαν Δημ Καρ Λαμπρ Μακρ Νικολ Παπ Σταμ",
        "αδ αλ αν αρ ελ ιδ ικ ιν ολ ον",
        "άκη ίδη ιάδη έλη",
    ),
}

# A surrogate grows by one syllable or character each time this many attempts collide. This widens
# a format with too few unused values instead of mapping two entities to the same surrogate.
ATTEMPTS_PER_NAME_SIZE = 2
ATTEMPTS_PER_FORMAT = 32


def _seeded_index(
    seed: Column, position: Column | int, n_choices: Column | int
) -> Column:
    """Return a pseudorandom index below ``n_choices``, determined by the seed and position."""
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(n_choices)).cast("int")


def _seeded_choice(
    choices: Sequence[str], seed: Column, position: Column | int
) -> Column:
    return F.get(
        F.split(F.lit(" ".join(choices)), " "),
        _seeded_index(seed, position, len(choices)),
    )


def _join_seeded_choices(
    choices: Sequence[str], seed: Column, count: Column, separator: str = ""
) -> Column:
    selected = F.transform(
        F.array_repeat(F.lit(0), count), lambda _, i: _seeded_choice(choices, seed, i)
    )
    return F.array_join(selected, separator)


def _case_when(cases: Sequence[tuple[Column, Column | str]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0]))


def _starts_with_script(text: Column, script: str) -> Column:
    return text.rlike(rf"^\p{{Is{script.title()}}}")


def _randomize_characters(
    text: Column, seed: Column, default_letters: Column | str = ascii_lowercase
) -> Column:
    """Replace digits with random digits, and letters with random ones of the same script and case."""

    def randomize_char(char: Column, position: Column) -> Column:
        script_cases = [
            (_starts_with_script(char, script), letters)
            for script, letters in ALPHABETS.items()
        ]
        cases = [
            (char.rlike(r"\p{N}"), digits),
            *script_cases,
            (char.rlike(r"\p{L}"), default_letters),
        ]
        alphabet = _case_when(cases).otherwise(char)
        replacement = F.substring(
            alphabet, _seeded_index(seed, position, F.length(alphabet)) + 1, F.lit(1)
        )
        return F.when(char.rlike(r"\p{Lu}"), F.upper(replacement)).otherwise(
            replacement
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit("."), 0), randomize_char), ""
    )


def _fake_given_name(name: Column, seed: Column, n_extra_parts: Column) -> Column:
    """Pick a given name of the same script and gender, hyphenating several after collisions."""
    pools = [names.split() for names in GIVEN_NAMES.values()]
    return _case_when(
        [
            (name.isin(pool), _join_seeded_choices(pool, seed, n_extra_parts + 1, "-"))
            for pool in pools
        ]
    )


def _fake_family_name(name: Column, seed: Column, n_extra_parts: Column) -> Column:
    """Generate a family name. Russian and Greek endings match the gender of the original."""

    def build_name(script: str) -> Column:
        stems, infixes, suffixes = (
            parts.split() for parts in FAMILY_NAME_PARTS[script]
        )
        return F.concat(
            _seeded_choice(stems, seed, -1),
            _join_seeded_choices(infixes, seed, n_extra_parts),
            _seeded_choice(suffixes, seed, -2),
        )

    russian = F.concat(
        build_name("cyrillic"), F.when(name.rlike("[ая]$"), "а").otherwise("")
    )
    greek = F.concat(build_name("greek"), F.when(name.endswith("ς"), "ς").otherwise(""))
    cases = [
        (_starts_with_script(name, "cyrillic"), russian),
        (_starts_with_script(name, "greek"), greek),
    ]
    return _case_when(cases).otherwise(build_name("latin"))


def _fake_email(address: Column, seed: Column, key: Column) -> Column:
    """Generate an email address, preserving the TLD and mapping each domain consistently."""
    local_part, domain, tld = (
        F.regexp_extract(address, r"^(.*)(@.*)(\..*)$", n) for n in (1, 2, 3)
    )
    domain_seed = F.sha2(F.concat(key, domain, key), 256)
    return F.concat(
        _randomize_characters(local_part, seed),
        _randomize_characters(domain, domain_seed),
        tld,
    )


def _fake_ipv4(address: Column, seed: Column, keep_widths: Column) -> Column:
    """Generate a valid IPv4 address, preserving each octet's digit count if ``keep_widths``."""

    def randomize_octet(octet: Column, position: Column) -> Column:
        return (
            F.when(~keep_widths, _seeded_index(seed, position, 256))
            .when(F.length(octet) == 1, _seeded_index(seed, position, 10))
            .when(F.length(octet) == 2, 10 + _seeded_index(seed, position, 90))
            .otherwise(100 + _seeded_index(seed, position, 156))
            .cast("string")
        )

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _fake_card_number(number: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number, preserving the first digit, which identifies the network."""
    payload = F.concat(
        number.substr(1, 1),
        _randomize_characters(F.regexp_extract(number, "^.(.*).$", 1), seed),
    )

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, digits, "0246813579")
        return F.when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = F.transform(
        F.regexp_extract_all(F.reverse(payload), F.lit(r"\d"), 0), luhn_term
    )
    return F.concat(
        payload,
        F.pmod(-F.aggregate(terms, F.lit(0), lambda acc, x: acc + x), F.lit(10)),
    )


def _fake_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = iban.substr(1, 2)
    account = _randomize_characters(F.substr(iban, F.lit(5)), seed)

    def mod97_step(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    chars = F.regexp_extract_all(F.concat(account, country, F.lit("00")), F.lit("."), 0)
    check_digits = 98 - F.aggregate(chars, F.lit(0), mod97_step)
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _fake_token(token: Column, seed: Column) -> Column:
    """Randomise a token, preserving its API key prefix, punctuation and any hexadecimal format."""
    prefix = F.regexp_extract(token, f"^(?:{API_KEY_PREFIX})(?=.{{16}})", 0)
    letters = F.when(token.rlike(r"^[\p{XDigit}:-]+$"), "abcdef").otherwise(
        ascii_lowercase
    )
    return F.concat(
        prefix,
        _randomize_characters(F.substr(token, F.length(prefix) + 1), seed, letters),
    )


def generate_surrogate(
    kind: Column, entity: Column, attempt: Column, key: Column
) -> Column:
    """Generate an entity's surrogate for one attempt, in the form ``normalize_entity`` returns.

    Each attempt's result depends only on the key and entity, and is unpredictable without the key.
    """
    seed = F.sha2(F.concat_ws("\n", key, kind, entity, attempt, key), 256)
    n_extra_parts = (attempt / ATTEMPTS_PER_NAME_SIZE).cast("int")
    n_extra_chars = (attempt / ATTEMPTS_PER_FORMAT).cast("int")
    padded_entity = F.concat(entity, F.repeat(F.lit("0"), n_extra_chars))
    return (
        F.when(kind == "given", _fake_given_name(entity, seed, n_extra_parts))
        .when(kind == "family", _fake_family_name(entity, seed, n_extra_parts))
        .when(
            kind == "email",
            _fake_email(
                F.concat(F.repeat(F.lit("a"), n_extra_chars), entity), seed, key
            ),
        )
        .when(kind == "ipv4", _fake_ipv4(entity, seed, n_extra_chars == 0))
        .when(kind == "card", _fake_card_number(padded_entity, seed))
        .when(kind == "iban", _fake_iban(padded_entity, seed))
        .otherwise(_fake_token(padded_entity, seed))
    )


def match_surface_format(kind: Column, surface: Column, surrogate: Column) -> Column:
    """Apply the separators or letter case of a mention's surface form to its surrogate."""
    surface_chars = F.regexp_extract_all(surface, F.lit("."), 0)

    def apply_layout(char: Column, position: Column) -> Column:
        offset_from_end = F.regexp_count(
            F.substr(surface, position + 1), F.lit(r"[A-Z\d]")
        )
        should_replace = char.rlike(r"[A-Z\d]") & (
            offset_from_end <= F.length(surrogate)
        )
        return F.when(
            should_replace, F.substring(surrogate, -offset_from_end, F.lit(1))
        ).otherwise(char)

    def apply_case(char: Column, position: Column) -> Column:
        is_upper = F.substring(surface, position + 1, F.lit(1)).rlike(r"\p{Lu}")
        return F.when(is_upper, F.upper(char)).otherwise(char)

    cased_chars = F.transform(
        F.regexp_extract_all(surrogate, F.lit("."), 0), apply_case
    )
    formatted_chars = F.transform(surface_chars, apply_layout)
    return (
        F.when(
            kind.isin("phone", "card", "ssn", "iban"), F.array_join(formatted_chars, "")
        )
        .when(kind.isin("email", "ipv6"), F.array_join(cased_chars, ""))
        .otherwise(surrogate)
    )
