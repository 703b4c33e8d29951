"""Lowercase gazetteers (word lists) for the PII labelers."""

# Frequent given names and surnames in English, German, French, Spanish and Portuguese.
GIVEN_NAMES = frozenset("""
    alice ana andreas anna anne antonio barbara camille carlos carmen charles claire daniel david
    elena elizabeth emily emma francisco george hans helen isabel jacques james jane javier jean
    jennifer jessica john jorge josé joseph joão juan julia karl klaus laura linda luis manuel
    maria marie maría mary michael miguel nicolas patricia paul pedro peter philippe pierre richard
    robert sabine sarah sophie stefan susan thomas ursula william wolfgang
    """.split())
SURNAMES = frozenset("""
    anderson becker bernard brown costa davis doe dubois dupont durand fernández ferreira fischer
    garcia garcía gonzález hoffmann jackson johnson jones lefebvre lópez martin martínez meyer
    miller moore moreau müller pereira petit pérez rodríguez santos schmidt schneider silva smith
    sánchez taylor thompson wagner weber williams wilson
    """.split())
# Capitalised words that indicate a sentence start, place, organisation or title, not a person.
NON_NAME_WORDS = frozenset("""
    airport avenue bank city college commons company corporation county court foundation general
    hospital hotel institute island lake licence license ministry museum national new north public
    republic river road saint san school south square states street the this union united
    university
    """.split())
STREET_WORDS = (
    "street st avenue ave road rd boulevard blvd lane drive court square".split()
)
TOP_LEVEL_DOMAINS = frozenset(
    "com org net edu gov info io eu us uk de fr es pt it nl br".split()
)
# Leading digits of Visa, Mastercard, American Express, Discover, JCB, Diners and UnionPay cards.
CARD_PREFIXES = tuple("4 51 52 53 54 55 34 37 6011 65 35 36 62".split())
# IBAN length by country code.
IBAN_LENGTHS = {
    "at": 20,
    "be": 16,
    "ch": 21,
    "de": 22,
    "es": 24,
    "fr": 27,
    "gb": 22,
    "ie": 22,
    "it": 27,
    "nl": 18,
    "pl": 28,
    "pt": 25,
}

# Context keywords that typically precede each kind of PII.
CUES = {
    "email": "email mail contact write courriel correo",
    "ip": "ip ipv address host client login",
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
    "phone": "phone tel telephone mobile cell fax call telefon téléphone teléfono",
    "iban": "iban account bank transfer konto compte cuenta",
    "ssn": "ssn social security",
    "birthdate": "born birth birthday dob geboren geburtsdatum né née naissance nacido nacimiento",
    "address": "address lives living resides home deliver ship",
    "name": "mr mrs ms dr prof dear name named signed patient herr frau mme monsieur señor señora",
}
# Context keywords that typically precede a non-personal number.
NEGATIVE_CUES = frozenset(
    "version release build order invoice isbn serial sku tracking part section chapter".split()
)
