"""Detection of personal data (PII) and secrets in text, using only Spark regular expressions.

Identifiers are matched by format. A person is detected by a listed given name before a capitalised
word, or by a title. The match extends over up to three capitalised words, with any initials and
particles between them. Every other occurrence of those name words in the document also matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender, used both to detect people and as surrogate values.
GIVEN_NAMES = {
    ("latin", "female"): """
        Alice Amanda Ana Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily
        Emma Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria
        María Marie Mary Monika Nicole Olivia Patricia Petra Sabine Sarah Sophie Susan Ursula
    """,
    ("latin", "male"): """
        Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans Jacques
        James Javier John José Joseph Juan Klaus Luis Manuel Matthew Michael Michel Miguel Nicolas
        Pablo Paul Pedro Peter Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang
    """,
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей Юрий",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Χρήστος",
}

# Honorifics in English, German, French and Spanish.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)

# Particles that can precede a family name in Dutch, German and the Romance languages.
NAME_PARTICLES = (
    "da",
    "de",
    "de la",
    "del",
    "di",
    "du",
    "van",
    "van den",
    "van der",
    "von",
    "von der",
)

# API key prefixes of well-known services.
API_KEY_PREFIX = (
    r"AKIA|ASIA|AIza|gh[opsur]_|github_pat_|xox[abps]-|sk-|[sr]k_(?:live|test)_"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"

# Order matters: if two patterns match at the same position, the first takes precedence.
IDENTIFIER_PATTERNS = {
    "email": r"[\p{L}\d_][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z\d]{4} ?\d{4}(?: ?(?=[A-Z]*\d)[A-Z\d]{4}){1,5}(?: ?\d{1,3})?",
    "card": r"(?<!\d\.)(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{15,16})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ -]?\d){7,14}"
    ),
    "secret": rf"(?:{API_KEY_PREFIX})[A-Za-z\d_-]{{16,}}+",
}

# Matches a value assigned to a key such as "password" or "api_key".
_ASSIGNED_SECRET = (
    r"""(?<=[=:][ "']{0,2})"""
    r"""(?<=(?i:password|passwd|secret|token|api.?key|access.?key|secret.?key)["']? ?[=:] ?["']?)"""
    r"""[^\s"'=][^\s"']{4,}[^\s"'.,;)]"""
)

_START = r"(?<![\p{L}\p{N}])"
_STOP = r"(?![\p{L}\p{N}])"
_ANY_IDENTIFIER = rf"{_START}(?:(?:{'|'.join(IDENTIFIER_PATTERNS.values())}){_STOP}|{_ASSIGNED_SECRET})"

_NAME_WORD = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?"
_GIVEN_NAME = "|".join(" ".join(GIVEN_NAMES.values()).split())
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_NEXT_NAME = rf"(?:\p{{Lu}}\. ?){{0,3}}(?:(?:{'|'.join(NAME_PARTICLES)}) )?(?!{_TITLE}){_NAME_WORD}{_STOP}"
_PERSON = (
    rf"(?=\p{{Lu}}){_START}(?=\p{{L}}{{2,12}}+\.? (?:[a-z]{{2,3}} ){{0,2}}+\p{{Lu}})"
    rf"(?:(?:{_TITLE}){{1,3}}+|({_GIVEN_NAME}) (?!\1\b)){_NEXT_NAME}(?: {_NEXT_NAME}){{0,2}}"
)


def extract_name_words(text: Column) -> Column:
    """Extract the distinct given and family names of the people detected in a text."""
    full_names = F.array_join(F.regexp_extract_all(text, F.lit(_PERSON), 0), " ")
    without_titles = F.regexp_replace(full_names, _START + _TITLE, "")
    words = F.regexp_extract_all(without_titles, F.lit(_NAME_WORD), 0)
    return F.sort_array(F.array_distinct(words), asc=False)


def build_mention_pattern(names: Column) -> Column:
    """Build a regex that matches every identifier and every occurrence of a word in ``names``."""
    pattern_with_names = F.concat(
        F.lit(f"{_ANY_IDENTIFIER}|{_START}(?:"),
        F.array_join(names, "|"),
        F.lit(f"){_STOP}"),
    )
    return F.when(F.size(names) > 0, pattern_with_names).otherwise(
        F.lit(_ANY_IDENTIFIER)
    )


def classify_mention(mention: Column, names: Column) -> Column:
    """Classify a ``build_mention_pattern`` match as an identifier type, ``given`` or ``family``."""
    is_name = F.array_contains(names, mention)
    entity_type = F.when(is_name & mention.isin(_GIVEN_NAME.split("|")), "given").when(
        is_name, "family"
    )
    for identifier_type, pattern in IDENTIFIER_PATTERNS.items():
        entity_type = entity_type.when(
            mention.rlike(f"^(?:{pattern})$"), identifier_type
        )
    return entity_type.otherwise("secret")


def normalize_entity(entity_type: Column, mention: Column) -> Column:
    """Return a mention's canonical form: for phones, the last ten digits without country code."""
    alphanumeric = F.regexp_replace(mention, r"[^A-Z\d]", "")
    national_number = F.regexp_replace(mention, r"^\+(?:\d{1,3}(?=\D)|\d)|\D", "")
    return (
        F.when(entity_type == "phone", F.right(national_number, F.lit(10)))
        .when(entity_type.isin("card", "ssn", "iban"), alphanumeric)
        .when(entity_type.isin("email", "ipv6"), F.lower(mention))
        .otherwise(mention)
    )
