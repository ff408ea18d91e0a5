"""Per-script reference data for detecting common personal names and generating synthetic ones."""

from dataclasses import dataclass

import regex


@dataclass(frozen=True)
class Script:
    """Name data for one writing system. Synthetic names are consonant-vowel syllables followed by a suffix."""

    letters: str
    given_names: dict[str, list[str]]
    consonants: str
    vowels: str
    given_endings: dict[str, list[str]]
    # Suffixes that mark a family name's gender, and so are preserved when its stem is replaced.
    family_endings: tuple[str, ...] = ()


SCRIPTS = {
    "latin": Script(
        letters=r"\p{Latin}",
        given_names={
            "female": """Alice Amanda Ana Anna Barbara Camille Carmen Catherine Claire Claudia Elena Elizabeth Emily
                         Emma Fatima Helga Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía
                         Margaret Maria María Marie Mary Monika Nancy Nathalie Olivia Patricia Priya Sabine Sarah
                         Sofia Sophie Susan Ursula""".split(),
            "male": """Ahmed Alejandro Andrew Antonio Carlos Charles Christopher Daniel David Diego François George
                       Hans Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Louis Luis Matthew Michael
                       Miguel Mohammed Nicolas Pablo Paul Peter Philippe Pierre Rahul Richard Robert Stefan Steven
                       Thomas William Wolfgang""".split(),
        },
        consonants="bdfgklmnprstv",
        vowels="aeiou",
        given_endings={
            "female": ["na", "ra", "lia", "tte"],
            "male": ["n", "rt", "mo", "s"],
        },
    ),
    "cyrillic": Script(
        letters=r"\p{Cyrillic}",
        given_names={
            "female": "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
            "male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
        },
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        given_endings={"female": ["на", "ра", "лия"], "male": ["н", "мир", "слав"]},
        family_endings=("ова", "ева", "ина", "ская", "ов", "ев", "ин", "ский"),
    ),
    "greek": Script(
        letters=r"\p{Greek}",
        given_names={
            "female": "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
            "male": "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
        },
        consonants="βγδκλμνπρτφχ",
        vowels="αειο",
        given_endings={"female": ["νη", "λία"], "male": ["ρος", "λης"]},
        family_endings=("ος", "ης", "ας", "ου", "η"),
    ),
}

# Honorifics, mapped to the gender they indicate.
TITLES = {
    **dict.fromkeys(
        ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"], "female"
    ),
    **dict.fromkeys(["Госпожа", "госпожа", "Κυρία", "κυρία"], "female"),
    **dict.fromkeys(["Mr", "Herr", "Monsieur", "Señor", "Sr"], "male"),
    **dict.fromkeys(["Господин", "господин", "Κύριος", "κύριος"], "male"),
    **dict.fromkeys(["Dr", "Prof"], "any"),
}

# Self-introduction phrases. What follows one is treated as a name even if it is not in the name lists.
INTRODUCTIONS = "my name is|mein Name ist|ich heiße|je m['’]appelle|me llamo|mi nombre es|меня зовут|με λένε"

GENDER_OF_GIVEN_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names
}

# Street name markers: a street type after or before the name, or a suffix. Particles may precede the name.
STREET_TYPES_AFTER_NAME = "Street|Avenue|Road|Lane|Drive|Boulevard"
STREET_TYPES_BEFORE_NAME = "[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]alle|[Aa]venida"
STREET_SUFFIXES = "straße|strasse|gasse|allee"
STREET_PARTICLES = "de|del|des|du|la"


def detect_script(word: str) -> str:
    """Return the script of a word's first letter, defaulting to Latin for scripts not in ``SCRIPTS``."""
    return next(
        (script for script in SCRIPTS if regex.match(SCRIPTS[script].letters, word)),
        "latin",
    )
