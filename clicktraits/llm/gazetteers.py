"""Gazetteers for PII detection. They need not be exhaustive, because a classifier is trained on their matches."""

# Common English, German, French and Spanish given names.
GIVEN_NAMES = """
    alejandro alice andreas anna antonio barbara camille carlos carmen charles chloé claire daniel david elizabeth
    emily emma francisco françois hans isabel james javier jean jennifer jessica john josé joseph juan julia jürgen
    karen klaus laura linda lucía lukas manuel maria maría marie mary michael michel monika nathalie nicolas olivia
    patricia paul peter philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
""".split()

# Common family names in the same languages.
SURNAMES = """
    anderson becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález hoffmann jackson
    johnson jones laurent lefebvre leroy lópez martin martínez meyer miller moore moreau müller pérez petit
    rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner weber williams wilson
""".split()

# Words indicating that a capitalised phrase names a place, an organisation or a document.
IMPERSONAL_NAME_WORDS = """
    agency association bank city college commons company corporation council county department foundation group
    inc institute kingdom license ltd new north public republic reserved rights river school software south states
    united university version
""".split()

STREET_TYPES = "avenue ave boulevard blvd close court drive lane place road rd square street st terrace way".split()

TOP_LEVEL_DOMAINS = "com de edu es eu fr gov info io net org uk".split()

# Card number (IIN) prefixes of the major card networks.
CARD_PREFIXES = "35 4 51 52 53 54 55 6011 62 65".split()

# Access key prefixes of widely used services.
KEY_PREFIXES = "AIza AKIA ghp_ github_pat_ glpat- sk_live_ xoxb- xoxp-".split()

# Context keywords for each PII type.
CUES = {
    "email": "contact email mail write".split(),
    "ip": "client host ip login".split(),
    "card": "card credit debit mastercard visa".split(),
    "phone": "call cell fax mobile phone tel telefon teléfono telephone téléphone".split(),
    "secret": "apikey auth bearer credential key passwd password secret token".split(),
    "account": "account compte cuenta iban konto".split(),
    "national_id": "security social ssn taxpayer".split(),
    "address": "address deliver lives living resides".split(),
    "name": "dear dr frau herr madame monsieur mr mrs ms name patient señor señora".split(),
}

# Context keywords indicating that a number or code is not PII.
IMPERSONAL_CUES = """
    build checksum commit digest hash invoice isbn order part revision serial sha sku total version
""".split()

# Verbs that tend to follow a person's name.
PERSON_VERBS = "asked born died explained lives replied said says told wrote".split()

# Words that are capitalised because they start a sentence, and should not be treated as the start of a name.
SENTENCE_OPENERS = "and ask at but by call contact for from hello hi if in on thanks the then this to when with".split()
