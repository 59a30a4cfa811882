"""Reference data for personal names: common given names, titles, and per-script rules for synthetic names."""

from __future__ import annotations

import random
import unicodedata
from typing import NamedTuple

# Common given names that are not also ordinary words.
GIVEN_NAMES = {
    "female": """
        Aisha Alice Amélie Anna Barbara Camille Carmen Chloé Claudia Elena Elizabeth Emily Emma Fatima Gabriele
        Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria María Marie Mary
        Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula
        Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Αικατερίνη Βασιλική Ελένη Μαρία Σοφία
    """.split(),
    "male": """
        Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David François George Hans Jacques
        James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Paul
        Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей
        Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος
    """.split(),
}
# Honorifics, keyed by implied gender.
TITLES = {
    "female": [
        "Mrs",
        "Ms",
        "Miss",
        "Frau",
        "Madame",
        "Mme",
        "Señora",
        "Sra",
        "госпожа",
        "κυρία",
    ],
    "male": ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин", "κύριος"],
    "given": ["Dr", "Prof"],
}
GENDER_BY_WORD = {
    word: gender
    for table in (GIVEN_NAMES, TITLES)
    for gender, words in table.items()
    for word in words
}


class NameAlphabet(NamedTuple):
    """Letters for generating synthetic names, with (female, male) suffixes for given names and surnames."""

    consonants: str
    vowels: str
    given_endings: tuple[str, str]
    surname_endings: tuple[str, str]
    feminine_surname_signs: tuple[str, ...] = ()


NAME_ALPHABETS = {
    "LATIN": NameAlphabet("bdfgklmnprstv", "aeiou", ("na", "rt"), ("ner", "ner")),
    "CYRILLIC": NameAlphabet(
        "бвгдклмнпрст", "аеиоу", ("на", "мир"), ("нова", "нов"), ("ва", "на", "ая")
    ),
    "GREEK": NameAlphabet(
        "βγδκλμνπρτ", "αειου", ("νη", "νος"), ("κου", "κος"), ("ου", "η", "ή", "α", "ά")
    ),
}


def get_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def generate_name(
    name: str, gender: str | None, rng: random.Random, attempt: int
) -> str | None:
    """Generate a given name for ``gender``, or a surname if it is None, in the same script as ``name``.

    The first attempt at a female or male given name samples a real one. Other names are built from random
    syllables and get longer as ``attempt`` increases. Returns None for unsupported scripts.
    """
    script = get_script(name[0])
    if script not in NAME_ALPHABETS:
        return None
    if gender in GIVEN_NAMES and attempt == 0:
        return rng.choice(
            [given for given in GIVEN_NAMES[gender] if get_script(given[0]) == script]
        ).lower()
    alphabet = NAME_ALPHABETS[script]
    is_feminine = (
        gender == "female" if gender else name.endswith(alphabet.feminine_surname_signs)
    )
    syllables = (
        rng.choice(alphabet.consonants) + rng.choice(alphabet.vowels)
        for _ in range(2 + attempt // 3)
    )
    return (
        "".join(syllables)
        + (alphabet.given_endings if gender else alphabet.surname_endings)[
            not is_feminine
        ]
    )
