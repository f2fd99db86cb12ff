"""Gazetteers of names and codes, expressed as regex alternations."""


def any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = any_of("""
    Alice Andrew Anna Antonio Barbara Carlos Carmen Charles Christopher Claire Daniel David Elizabeth Emily Emma
    François Hans Isabel James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus Laura
    Linda Lucía Luis Margaret Maria María Marie Mary Matthew Michael Michel Monika Nathalie Olivia Patricia Paul
    Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas William Wolfgang
""")
SURNAMES = any_of("""
    Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García González Hoffmann Jackson
    Johnson Jones Lefebvre López Martin Martínez Meyer Miller Moore Moreau Müller Pérez Petit Rodríguez Sánchez
    Schmidt Schneider Smith Taylor Thompson Wagner Weber Williams Wilson
""")
TITLES = any_of("Dr Frau Herr Miss Mme Mr Mrs Ms Prof Señor Señora")
STREET_TYPES = any_of(
    "Avenue Ave Boulevard Blvd Drive Lane Place Road Rd Square Street St"
)
# Keywords indicating that a name refers to a place or an organisation.
INSTITUTIONS = any_of(
    "Airport Award College Foundation Hospital Inc Institute Ltd Museum Prize School University"
)
TOP_LEVEL_DOMAINS = any_of(
    "at au be ca ch co com de edu es eu fr gov info io it me mx net nl org ru uk us"
)
# Issuer prefixes of the major card networks.
CARD_ISSUERS = any_of("2[2-7] 3[04-8] 4 5[1-5] 6[025]")
IBAN_COUNTRIES = any_of(
    "AT BE BG CH CZ DE DK EE ES FI FR GB GR HR HU IE IT LT LU LV NL NO PL PT RO SE SI SK TR"
)
# Access key prefixes used by well-known services.
KEY_PREFIXES = any_of("AIza AKIA gh[ops]_ glpat- sk[-_] xox[bp]-")
