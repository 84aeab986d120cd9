"""Common names and titles. Given names are used to detect people in text, and all names serve as surrogates."""

FEMALE, MALE, GIVEN, FAMILY = NAME_KINDS = (
    "female_name",
    "male_name",
    "given_name",
    "family_name",
)

# Given names by script and gender.
GIVEN_NAMES = {
    "Latin": {
        FEMALE: "Alice Anna Barbara Camille Carmen Claire Claudia Elizabeth Emily Emma Helga Isabel Jane Jennifer "
        "Julia Laura Linda Lucía Maria Marie Mary María Monika Olivia Patricia Sarah Sophie Susan Ursula",
        MALE: "Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James Javier Jean John José "
        "Juan Klaus Louis Michael Miguel Pablo Paul Peter Pierre Richard Robert Thomas William Wolfgang",
    },
    "Cyrillic": {
        FEMALE: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    },
    "Greek": {
        FEMALE: "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
        MALE: "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Πέτρος",
    },
}

# Family names by script, in their female and male forms where these differ.
_LATIN_FAMILIES = "Bernard Clark Dubois Fischer García Harris Jones López Meyer Moreau Navarro Taylor Weber Wilson"
FAMILY_NAMES = {
    "Latin": {FEMALE: _LATIN_FAMILIES, MALE: _LATIN_FAMILIES},
    "Cyrillic": {
        FEMALE: "Волкова Кузнецова Морозова Попова Смирнова Соколова",
        MALE: "Волков Кузнецов Морозов Попов Смирнов Соколов",
    },
    "Greek": {
        FEMALE: "Βλάχου Μακρή Παπαδάκη Παπαδοπούλου",
        MALE: "Βλάχος Μακρής Παπαδάκης Παπαδόπουλος",
    },
}
# Name endings treated as female when neither the name lists nor a title determine the gender.
FEMALE_ENDING = "[aeаяαάηήυύ]$"

# Titles, keyed by the kind of given name that follows them.
TITLES = {
    FEMALE: "Mrs. Mrs Ms. Ms Miss Frau Madame Mme Señora Sra. Госпожа госпожа Κυρία κυρία",
    MALE: "Mr. Mr Herr Herrn Monsieur Señor Sr. Господин господин Κύριος κύριος",
    GIVEN: "Dr. Prof.",
}


def given_names(gender: str) -> list[str]:
    """Return the known given names for ``gender`` across all scripts."""
    return [
        name for by_gender in GIVEN_NAMES.values() for name in by_gender[gender].split()
    ]
