"""Reference data for the PII operator: common given names and rules for generating new ones."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

FEMALE = "female"
MALE = "male"
NEUTRAL = "neutral"

# A capitalised word that follows one of these titles is treated as a name.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Mx",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Sr",
    "Sra",
)


@dataclass(frozen=True)
class Script:
    """A writing system, identified by its Unicode script name.

    :param given_names: names by gender, used for detection and as the preferred surrogates.
    :param given_endings: suffixes for synthetic given names, by gender.
    :param family_endings: gendered family name suffixes, which surrogates preserve.
    """

    name: str
    consonants: str
    vowels: str
    given_names: Mapping[str, str]
    given_endings: Mapping[str, str]
    family_endings: str


SCRIPTS = (
    Script(
        name="Latin",
        consonants="bcdfghklmnprstvz",
        vowels="aeiou",
        given_names={
            FEMALE: "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima"
            " Hannah Helen Isabel Jane Jennifer Julia Laura Linda Lucía Maria María Marie Mary"
            " Olivia Patricia Priya Sarah Sophie Susan",
            MALE: "Ahmed Antonio Carlos Charles Daniel David François George Hans Henry Jacques"
            " James Javier John José Joseph Juan Jürgen Klaus Louis Luis Michael Miguel Paul Peter"
            " Pierre Richard Robert Thomas William",
            NEUTRAL: "Alex Casey Dominique Jamie Morgan Riley",
        },
        given_endings={FEMALE: "lina", MALE: "rio", NEUTRAL: "ley"},
        family_endings="dóttir ová ska ski",
    ),
    Script(
        name="Cyrillic",
        consonants="бвгдзклмнпрстфхш",
        vowels="аеиоу",
        given_names={
            FEMALE: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        },
        given_endings={FEMALE: "лина", MALE: "слав"},
        family_endings="ев ева ин ина ов ова ская ский",
    ),
    Script(
        name="Greek",
        consonants="βγδζθκλμνξπρτφχ",
        vowels="αεηιο",
        given_names={
            FEMALE: "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
            MALE: "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
        },
        given_endings={FEMALE: "νία", MALE: "νος"},
        family_endings="ας η ης ος ου",
    ),
)
