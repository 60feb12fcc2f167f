"""Lowercase word lists (gazetteers) used by the personal data (PII) labelers."""


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = _words(
    "alice ana andreas anna antonio barbara bob camille carlos carmen charles daniel david "
    "elizabeth emily emma françois hans isabel jacques james jane javier jean jennifer john josé "
    "joseph juan julia jürgen klaus laura linda lucía luis maria marie mary maría michael michel "
    "monika nathalie patricia paul peter petra pierre richard robert sarah sophie stefan susan "
    "thomas ursula william wolfgang"
)
SURNAMES = _words(
    "anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía "
    "gonzález hernández hoffmann johnson jones lefebvre leroy lópez martin martínez meyer miller "
    "moreau müller pérez rodríguez sánchez schmidt schneider smith taylor wagner weber williams "
    "wilson"
)

# Words indicating that a capitalized phrase names an organization, place or other non-person entity.
NON_PERSON_WORDS = _words(
    "airport association avenue bank city college commons company corporation county department "
    "foundation general group hospital inc institute international license ltd museum national new "
    "public republic road school states street united university"
)

# Street types: suffixes in English, prefixes in French and Spanish.
STREET_WORDS = _words(
    "ave avenue blvd boulevard court drive lane place rd road st street way"
)
STREET_PREFIXES = _words("avenida avenue boulevard calle chemin paseo plaza rue")

# Common top-level domains, and role-based mailboxes that are not tied to an individual.
MAIL_DOMAINS = _words("at be ca ch com de edu es eu fr gov info io mx net org uk")
ROLE_MAILBOXES = _words(
    "abuse admin contact help info noreply postmaster sales support webmaster"
)

# Card number prefixes of the major networks, and IBAN country codes.
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
IBAN_COUNTRIES = _words("at be ch de dk es fi fr gb ie it lu nl no pl pt se")

# Prefixes of local, private and broadcast IP addresses, which do not identify a person.
NON_ROUTABLE_IP_PREFIXES = (
    "0.",
    "10.",
    "127.",
    "169.254.",
    "192.168.",
    "255.",
    "fe80:",
)

# Context words that signal personal data, keyed by kind.
CONTEXT_CUES = {
    "email": _words("contact correo courriel email kontakt mail reach write"),
    "ip": _words("client host ip ipv6 login"),
    "card": _words(
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
    ),
    "phone": _words(
        "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
    ),
    "national_id": _words("security social ssn taxpayer"),
    "iban": _words("account compte cuenta iban konto transfer"),
    "birth_date": _words(
        "birth birthday born dob geboren nacida nacido naissance né née"
    ),
    "address": _words(
        "address adresse deliver dirección habite lives living ship vive wohnt"
    ),
    "name": _words(
        "dear dr frau herr madame miss mme monsieur mr mrs ms name prof señor señora"
    ),
}

# Context words that signal a number or name does not refer to a person.
NEGATIVE_CONTEXT_CUES = _words(
    "article barcode build chapter invoice isbn model order release section serial sku version"
)
