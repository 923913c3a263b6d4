"""Lowercase word lists used by the gazetteer and context labelers."""


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames in English, German, French and Spanish texts.
GIVEN_NAMES = _word_set("""
    ahmed alejandro alexander alice amanda ana andrea andreas andrew anna anne anthony antonio barbara bob brian
    camille carlos carmen catherine charles charlotte christian christopher claire daniel david elena elizabeth
    emily emma eric fatima francisco françois george hannah hans helen isabel isabelle jacques james jane javier
    jean jennifer jessica john jose josé joseph juan julia jürgen karen katharina kevin klaus laura linda lisa
    louis lucas luis lukas manuel margaret maria maría marie martin mary matthew michael michel miguel mohammed
    monika nancy nathalie nicolas oliver olivia pablo patricia paul pedro peter petra philippe pierre priya richard
    robert sabine sandra sarah sofia sophie stefan stephen steven susan thomas ursula wei william wolfgang
    """)
SURNAMES = _word_set("""
    anderson becker bernard brown chen clark davis díaz dubois dupont durand fernández fischer garcia garcía gómez
    gonzález harris hernández hoffmann jackson johnson jones khan kim kumar laurent lee lefebvre leroy lewis lópez
    martin martínez meyer miller moore moreau müller nguyen patel pérez petit robinson rodríguez sánchez schmidt
    schneider schulz singh smith taylor thompson wagner walker wang weber williams wilson zhang
    """)

# Capitalized words that refer to things, places, dates and organizations rather than people.
NON_PERSON_WORDS = _word_set("""
    agency airport association avenue bank center centre church city college commons company corporation council
    county department east edition foundation friday general group hospital hotel inc institute international
    island kingdom lake library license ltd ministry monday museum national new north office park press public
    republic river road saint saturday school society software south states station street sunday thursday tuesday
    union united university version wednesday west
    """)

STREET_WORDS = _word_set(
    "alley avenue ave boulevard blvd court drive lane place rd road square st street terrace way"
)
EMAIL_TLDS = _word_set("at ca ch com de edu es eu fr gov info io it net nl org uk")

# Card number prefixes of the major networks, and access key prefixes of widely used services.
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
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk_live_", "xoxb-")

# Context words that commonly precede each kind of PII.
CUES = {
    "email": _word_set("contact correo courriel email mail mailto write"),
    "ip": _word_set("address client host ip login"),
    "card": _word_set(
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
    ),
    "phone": _word_set(
        "call cell fax handy mobile móvil phone tel telefon teléfono téléphone telephone"
    ),
    "name": _word_set(
        "author contact dear dr frau hello herr hi madame miss mme monsieur mr mrs ms name named prof regards "
        "señor señora signed sincerely sr sra"
    ),
    "address": _word_set(
        "address adresse deliver dirección live lives living resides ship"
    ),
    "birth_date": _word_set(
        "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née"
    ),
    "national_id": _word_set("security social ssn taxpayer"),
    "iban": _word_set("account compte cuenta iban konto transfer"),
    "secret": _word_set(
        "apikey auth contraseña key passe passwd password passwort pwd secret token"
    ),
}
# Context words that commonly precede numbers and names that are not PII.
NEGATIVE_CUES = _word_set(
    "build chapter doi invoice isbn issn order part published release section serial sku version"
)

# Placeholder markers that documentation uses instead of real values.
PLACEHOLDERS = ("changeme", "xxxx", "****", "your_", "your-", "${", "{{", "<")
