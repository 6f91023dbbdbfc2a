"""Per-script reference data for detecting personal names and generating similar surrogates."""

from dataclasses import dataclass


@dataclass(frozen=True)
class NameStyle:
    """Naming conventions for one gender in one script. Names and suffixes are lowercase.

    Attributes:
        script: A Unicode script.
        gender: A key of `GENDERED_TITLES`.
        given: Given names, used both to detect people and to sample their surrogates.
        given_ending: Suffix for generated given names.
        family_pattern: Regex matching family names of this gender; the first matching style is used.
        family_ending: Suffix for generated family names.
    """

    script: str
    gender: str
    given: tuple[str, ...]
    given_ending: str
    family_pattern: str
    family_ending: str


def _split_names(names: str) -> tuple[str, ...]:
    return tuple(names.split())


# Common given names, excluding those that are also ordinary words.
FEMALE_LATIN = _split_names(
    """alice anna barbara carmen catherine claire elena elizabeth emily emma hannah helga isabel jennifer jessica
    julia laura linda lucia margaret maria marie mary monika nathalie olivia patricia sabine sarah sophie susan"""
)
MALE_LATIN = _split_names(
    """andrew antonio carlos charles daniel david françois george hans jacques james javier john josé joseph juan
    klaus luis michael miguel paul peter philippe pierre richard robert stefan thomas william wolfgang"""
)
FEMALE_CYRILLIC = _split_names(
    "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия"
)
MALE_CYRILLIC = _split_names(
    "александр алексей андрей владимир дмитрий иван михаил николай павел сергей"
)
FEMALE_GREEK = _split_names("αγγελική βασιλική δήμητρα ελένη κατερίνα μαρία σοφία")
MALE_GREEK = _split_names("βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης")

NAME_STYLES = (
    NameStyle("Cyrillic", "female", FEMALE_CYRILLIC, "ия", "[ая]$", "ова"),
    NameStyle("Cyrillic", "male", MALE_CYRILLIC, "ий", "", "ов"),
    NameStyle("Greek", "male", MALE_GREEK, "ιος", "ς$", "άκης"),
    NameStyle("Greek", "female", FEMALE_GREEK, "ία", "", "άκη"),
    NameStyle("Latin", "female", FEMALE_LATIN, "ia", "(ov[aá]|ska)$", "ova"),
    NameStyle("Latin", "male", MALE_LATIN, "us", "", "er"),
)

# Honorifics in English, German, French and Spanish.
ABBREVIATED_TITLES = _split_names("mr mrs ms mx dr prof mme mlle sr sra srta")
TITLES = _split_names("miss sir herr frau monsieur madame señor señora")
GENDERED_TITLES = {
    "female": _split_names("mrs ms miss frau mme mlle madame sra srta señora"),
    "male": _split_names("mr sir herr monsieur sr señor"),
}

# Consonants and vowels used to generate synthetic names, by script.
CONSONANTS_AND_VOWELS = {
    "Latin": ("bdfghklmnprstv", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφ", "αειου"),
}
