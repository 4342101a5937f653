"""Regex detectors for candidate PII spans, and the weak labeling functions that vote on them.

The patterns use possessive quantifiers and match only from the start of a character run, so that
matching takes linear time and cannot overflow the stack on any input.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

PII_TYPES = (
    "email",
    "ip",
    "card",
    "phone",
    "address",
    "birthdate",
    "iban",
    "name",
    "secret",
    "ssn",
)
LABELERS = ("layout", "validity", "filler", "gazetteer", "cue", "boundary")
CONTEXT_CHARS = 40

# Gazetteers: common given names, place and organisation terms, and well-known prefixes.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Hans Isabel Ivan James Jane Jean Jennifer John José Joseph Juan
    Julia Karen Laura Linda Luis Maria María Marie Mary Michael Mohammed Olga Patricia Paul Peter
    Pierre Priya Richard Robert Sarah Sophie Stefan Susan Thomas Wei William
"""
NON_PERSON_NAMES = """
    Airport Avenue Bank Bridge City College Company Corporation County Foundation Hospital Inc
    Institute Lake License Ltd Museum Park River Road School Street University
"""
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo"
ROLE_MAILBOXES = "admin contact info noreply postmaster sales support webmaster"
CARD_ISSUER_PREFIXES = "4 34 37 51 52 53 54 55 6011 65"
CALLING_CODES = "1 7 33 34 39 44 49 52 55 61 81 86 91"
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT NL NO PL PT SE"
KEY_PREFIXES = "AIza AKIA ASIA ghp_ glpat- sk_live_ xoxb-"
# Context cues: words that precede a person's name, and words that precede a non-PII number or code.
HONORIFICS = "Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
NAME_CUES = (
    HONORIFICS
    + " Attn Contact Dear Hello Hi Name Named Patient Regards Signed Sincerely"
)
NON_PII_CUES = (
    "build checksum commit invoice isbn md5 order serial sha1 sha256 tracking version"
)


def regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _reduce_digits(digits: Column, merge: Callable[[Column, Column], Column]) -> Column:
    return F.aggregate(F.split(digits, "").cast("array<int>"), F.lit(0), merge)


def _is_ip(value: Column) -> Column:
    octet_pattern = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.forall(
        F.split(value, r"\."), lambda octet: octet.rlike(f"^{octet_pattern}$")
    )


def _is_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""
    digits = F.reverse(_extract_digits(value))
    undoubled = F.regexp_replace(digits, "(.).?", "$1")
    doubled = F.translate(
        F.regexp_replace(digits, ".(.?)", "$1"), "12345678", "24681357"
    )
    checksum = _reduce_digits(
        F.concat(undoubled, doubled), lambda acc, digit: acc + digit
    )
    return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: with the first four characters moved to the end, mod 97 is 1."""
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "(.{4})(.*)", "$2$1")
    digits = F.array_join(
        F.transform(F.split(rotated, ""), lambda char: F.conv(char, 36, 10)), ""
    )
    return _reduce_digits(digits, lambda acc, digit: (10 * acc + digit) % 97) == 1


class Detector(NamedTuple):
    """Finds and votes on candidate spans that match ``pattern`` in texts containing ``trigger``.

    ``layout`` is a regex for the expected format, ``personal`` and ``impersonal`` are gazetteer
    patterns for and against PII, and ``cues`` are context words that precede a span. Valid matches
    of a base detector are always treated as PII.
    """

    kind: str
    trigger: str
    pattern: str
    cues: str
    layout: str | None = None
    personal: str | None = None
    impersonal: str | None = None
    is_valid: Callable[[Column], Column] = lambda _: F.lit(False)
    is_base: bool = False

    def votes(
        self, value: Column, left_context: Column, right_context: Column
    ) -> Column:
        """Return one vote per labeler in ``LABELERS``: 1 for PII, -1 for not PII, 0 to abstain."""

        def matches(text: Column, pattern: str | None) -> Column:
            return text.rlike(pattern) if pattern else F.lit(False)

        def preceded_by(words: str) -> Column:
            return left_context.rlike(
                rf"(?iU)(?<!\p{{L}}){regex_alternation(words)}(?: \p{{L}}+){{0,2}}\W{{0,4}}\z"
            )

        def vote(
            positive: Column = F.lit(False), negative: Column = F.lit(False)
        ) -> Column:
            return F.when(negative, -1).when(positive, 1).otherwise(0)

        matches_layout = matches(value, self.layout and rf"^(?:{self.layout})\z")
        is_inside_token = left_context.rlike(r"[\p{L}\p{N}]\z") | right_context.rlike(
            r"^[\p{L}\p{N}]"
        )
        votes_by_labeler = {
            "layout": vote(matches_layout, ~matches_layout & F.lit(bool(self.layout))),
            "validity": vote(self.is_valid(value)),
            "filler": vote(
                negative=value.rlike(r"(?i)(\w)(?:\W?\1){7}|your_|placeholder")
            ),
            "gazetteer": vote(
                matches(value, self.personal), matches(value, self.impersonal)
            ),
            "cue": vote(
                preceded_by(self.cues),
                preceded_by(NON_PII_CUES) & ~preceded_by(self.cues),
            ),
            "boundary": vote(negative=is_inside_token),
        }
        return F.array(*(votes_by_labeler[labeler] for labeler in LABELERS))


_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_SECRET_CHAR = "[A-Za-z0-9_+/-]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

_EMAIL_DETECTOR = Detector(
    "email",
    trigger="@",
    pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    cues="contact email mail mailto write",
    layout=r".{3,250}[. \])][A-Za-z]{2,24}",
    personal=rf"(?i)[@ \])]{regex_alternation(MAIL_PROVIDERS)}\b",
    impersonal=rf"(?i)^{regex_alternation(ROLE_MAILBOXES)}[@ \[(]",
    is_valid=lambda _: F.lit(True),
    is_base=True,
)
_CARD_DETECTOR = Detector(
    "card",
    trigger=_DIGIT,
    pattern=r"[0-9](?:[\x20-]?[0-9]){12,}+",
    cues="amex card carte karte mastercard tarjeta visa",
    layout=r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5}",
    personal=rf"^{regex_alternation(CARD_ISSUER_PREFIXES)}.{{11,18}}\z",
    is_valid=_is_card,
    is_base=True,
)
_PHONE_DETECTOR = Detector(
    "phone",
    trigger=_DIGIT,
    pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
    cues="call cell fax mobile phone tel telefon telephone teléfono téléphone",
    layout=r"\+[1-9](?:[ ().-]{0,2}[0-9]){8,14}",
    personal=rf"^\+{regex_alternation(CALLING_CODES)}[ (-]",
    is_valid=_is_phone,
    is_base=True,
)
_SECRET_DETECTOR = Detector(
    "secret",
    trigger=_DIGIT,
    pattern=rf"(?<!{_SECRET_CHAR})(?={_SECRET_CHAR}*?[0-9])(?={_SECRET_CHAR}*?[A-Za-z]){_SECRET_CHAR}{{8,}}+",
    cues="apikey bearer key passwd password pwd secret token",
    personal=f"^{regex_alternation(KEY_PREFIXES)}",
)
DETECTORS = (
    _EMAIL_DETECTOR,
    _EMAIL_DETECTOR._replace(
        trigger=r"at[\])]",
        pattern=rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        is_base=False,
    ),
    Detector(
        "ip",
        trigger=_DIGIT,
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        cues="address client host ip server",
        layout=r"(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\b\.?){4}",
        impersonal=r"^(?:0|127|255)\.",
        is_valid=_is_ip,
        is_base=True,
    ),
    _CARD_DETECTOR,
    # The greedy base patterns also consume any number that follows, and so miss the card or phone.
    _CARD_DETECTOR._replace(
        pattern=r"\b[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{3,4}\b", is_base=False
    ),
    _PHONE_DETECTOR,
    _PHONE_DETECTOR._replace(
        pattern=r"(?<![0-9.-])(?:\+[0-9]{1,3} )?"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}\b",
        layout=r"[+(].*|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[1-9].*",
        is_valid=lambda _: F.lit(False),
        is_base=False,
    ),
    Detector(
        "address",
        trigger=_DIGIT,
        pattern=rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}}+(?: {_CAPITALISED_WORD}){{2,4}}+",
        cues="address deliver live lives resides ship",
        personal=rf" {regex_alternation(STREET_TYPES)}\b",
    ),
    Detector(
        "birthdate",
        trigger=_DIGIT,
        pattern=r"[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-9]{1,2}[./][0-9]{1,2}[./][12][0-9]{3}",
        cues="birth birthday born dob geboren nacida nacido née",
    ),
    Detector(
        "iban",
        trigger=_DIGIT,
        pattern=r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?",
        cues="account iban konto",
        personal=f"^{regex_alternation(IBAN_COUNTRIES)}",
        is_valid=_is_iban,
    ),
    Detector(
        "name",
        trigger=r"\p{Lu}",
        pattern=rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?!{regex_alternation(NAME_CUES)}(?!\p{{L}}))"
        rf"(?:{_CAPITALISED_WORD}(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD}){{1,2}}+"
        rf"|(?<=\b{regex_alternation(HONORIFICS)}\.? ){_CAPITALISED_WORD})",
        cues=NAME_CUES,
        personal=rf"(?:^| ){regex_alternation(GIVEN_NAMES)} ",
        impersonal=rf"\b{regex_alternation(NON_PERSON_NAMES)}\b",
    ),
    _SECRET_DETECTOR,
    _SECRET_DETECTOR._replace(trigger="AKIA", pattern="AKIA[A-Z0-9]{16}"),
    Detector(
        "ssn",
        trigger=_DIGIT,
        pattern=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        cues="security ssn",
        layout=r"(?!000|666|9)...-(?!00)..-(?!0000)....",
    ),
)
