"""PII kind definitions: candidate patterns, format validators, gazetteers and context cues.

Patterns use Java regex syntax. Quantifiers are possessive and matches begin only at the start of a run, so a long run
of letters or digits takes linear time and cannot overflow the stack. The matches equal those of plain greedy patterns.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` finds candidate spans in texts that match ``trigger``, and ``well_formed`` validates their format.
    ``listed`` and ``delisted`` are positive and negative gazetteers matched against the span, and ``cues`` are context
    words that precede it. A well-formed span of a ``base`` kind is reported regardless of the classifier score.
    """

    name: str
    pattern: str
    trigger: str
    cues: str
    well_formed: Callable[[Column], Column] | None = None
    listed: str | None = None
    delisted: str | None = None
    base: bool = False


def regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn checksum.

    Every second digit from the right is doubled and replaced by the digit sum of the result.
    """
    digits = _extract_digits(value)
    luhn_digits = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: F.when(
            index % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    checksum = F.aggregate(
        luhn_digits, F.lit(0), lambda acc, digit: acc + digit.cast("int")
    )
    return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

# Gazetteers: public email providers, role mailboxes, card issuer prefixes, country calling codes, street suffixes,
# common given names, and words that indicate a place or organization name.
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton protonmail web yahoo yandex"
_ROLE_MAILBOXES = "admin contact help info no-reply noreply office postmaster press sales support webmaster"
_CARD_ISSUERS = "2[2-7] 3[4-8] 4 5[1-5] 6011 62 65"
_CALLING_CODES = "1 7 20 27 3[0-9] 4[0-9] 5[1-8] 6[0-6] 8[1246] 9[0-8]"
_STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Terrace Way"
)
_GIVEN_NAMES = """
    Ahmed Alice Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily
    Emma Fatima François George Hans Isabel Jacques James Jane Javier Jean Jennifer John José Joseph Juan Julia Jürgen
    Karen Klaus Laura Linda Lucía Luis Manuel Maria María Marie Mary Michael Michel Miguel Mohammed Monika Nicolas
    Olivia Patricia Paul Pedro Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William
"""
_NON_PERSON_WORDS = f"{_STREET_WORDS} Airport Bank Church Company Foundation Hospital Inc Institute License Ltd University"

# Context cues: words that precede a person's name, and words that precede non-PII numbers.
_NAME_CUES = "Attn Author Contact Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Name Patient Prof Señor Señora"
NEGATIVE_CUES = "build checksum commit invoice isbn order release serial sku ticket tracking version"

# Honorifics, after which even a single word is likely a name, and surname particles.
_TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora"
_PARTICLES = "al bin da de del der di du la van von"

_CAPITALIZED = r"\p{Lu}\p{Ll}++"
# A single name token, such as McDonald, O'Brien or Jean-Luc.
_NAME_WORD = rf"(?:\p{{Lu}}['’])?{_CAPITALIZED}(?:-?{_CAPITALIZED})*+"
_ADDITIONAL_NAME = rf"(?: (?:{regex_alternation(_PARTICLES)} ){{0,2}}{_NAME_WORD})"
_AFTER_TITLE = rf"(?<={regex_alternation(_TITLES)}\.? )"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        cues="contact correo courriel e-mail email mail mailto write",
        well_formed=lambda value: value.isNotNull(),
        listed=rf"(?i)@{regex_alternation(_MAIL_PROVIDERS)}\.",
        delisted=rf"(?i)\A{regex_alternation(_ROLE_MAILBOXES)}@",
        base=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        trigger="[0-9]",
        cues="address client from host ip login",
        well_formed=lambda value: value.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"),
        delisted=r"\A(?:0|10|127|169\.254|192\.168|255)\.",
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        trigger="[0-9]",
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
        well_formed=_is_card_number,
        listed=rf"\A{regex_alternation(_CARD_ISSUERS)}",
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger="[0-9]",
        cues="call cell fax mobile phone tel telefon telephone teléfono téléphone",
        well_formed=lambda value: F.length(_extract_digits(value)).between(9, 15),
        listed=rf"\A\+{regex_alternation(_CALLING_CODES)}[ (.-]",
        base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![.-]?[0-9])",
        trigger="[0-9]",
        cues="call cell fax mobile phone tel telephone",
        well_formed=lambda value: _extract_digits(value).rlike(r"\A[2-9][0-9]{2}[2-9]"),
        delisted=r"\A\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        trigger="[0-9]",
        cues="security ssn taxpayer",
        well_formed=lambda value: ~value.rlike(r"\A(?:000|666|9)|-00-|-0000"),
    ),
    PiiKind(
        "birth_date",
        r"[0-9](?<![0-9./-][0-9])(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?![./-]?[0-9])",
        trigger="[0-9]",
        cues="birth birthday born dob geboren nacida nacido naissance",
    ),
    PiiKind(
        "address",
        rf"[0-9](?<![0-9.-][0-9])[0-9]{{0,4}}(?: {_CAPITALIZED}){{2,4}}",
        trigger="[0-9]",
        cues="address adresse anschrift dirección lives resides",
        listed=rf" {regex_alternation(_STREET_WORDS)}(?!\p{{L}})",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{regex_alternation(_NAME_CUES)}\.? )"
        rf"(?:{_NAME_WORD}{_ADDITIONAL_NAME}++|{_AFTER_TITLE}{_NAME_WORD})",
        trigger=rf" (?=\p{{Lu}})(?:(?<=\p{{Ll}} )|{_AFTER_TITLE})",
        cues=_NAME_CUES,
        listed=rf"(?<!\p{{L}}){regex_alternation(_GIVEN_NAMES)} ",
        delisted=rf" {regex_alternation(_NON_PERSON_WORDS)}(?!\p{{L}})",
    ),
)
