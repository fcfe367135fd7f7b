"""Keyed surrogates for personal data in texts, with Spark expressions only.

Found are e-mail addresses, IP addresses, card, account and phone numbers, and
the names of people who are introduced by a title such as Mrs or Herr or by words
such as "my name is", or who have a common given name; the capitalised word after
a given name counts as the family name.  Once found, a name is also replaced where
it stands by itself in the same text.

Every letter or digit moves within its own kind (vowels, consonants, digits; each
script and case by itself) by an amount drawn from the key and the characters
before it.  That is a bijection on entities of one shape, so two entities can
never collide: equal ones get equal surrogates everywhere and different ones
stay different.  Case, length, script and punctuation remain, as do titles and
final vowels of names, which carry the gender, and the check sum of card numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import fresh
from tessera.sources import read_table

#: Titles that introduce a name.
TITLES = """Mr Mrs Ms Miss Mx Sir Dr Doctor Prof Professor Herr Herrn Frau Doktor Señor Señora Señorita Sr Sra Srta Don Doña Dra Doctora
Profesor Profesora Monsieur Madame Mademoiselle Mme Mlle Docteur Professeur Maître Господин Госпожа Доктор Профессор""".split()

#: Words before a name with which people introduce themselves.
CUES = ["my name is", "mein Name ist", "ich heiße", "ich heisse", "me llamo", "mi nombre es", "je m['’]appelle", "mon nom est", "меня зовут"]

#: Common given names that are no other words.
GIVEN_NAMES = """Aaron Adam Adrian Agnes Alan Albert Alejandro Alexander Alexandra Alice Alicia Amanda Amy Ana Anastasia Andrea Andreas Andrew
Andrés Angela Anita Ann Anna Anne Annette Anthony Antoine Antonio Arthur Barbara Beatriz Benjamin Bernard Bernd Birgit Brian Brigitte Camille
Carla Carlos Carmen Carol Caroline Catherine Charles Charlotte Christina Christine Christoph Christopher Claire Claudia Cristina
Céline Daniel Daniela David Deborah Denis Diego Dieter Dmitri Dominique Donald Donna Dorothy Eduardo Edward Elena Elisabeth Elizabeth Emily Emma
Enrique Eric Eva Felix Fernando Florian François Françoise Friedrich Gabriel Gary George Gerald Gerhard Guillaume Gérard Günter Hans Hannah
Heinz Helen Helga Helmut Henri Henry Hélène Ignacio Igor Ingrid Irina Isabel Isabelle Ivan Jacob Jacques James Jane Janet Jason Javier Jean
Jeffrey Jennifer Jessica Joan John Jonathan Jorge Joseph José Juan Judith Julia Julie Julien Jörg Jürgen Karen Karin Karl Katharina Kathleen
Kevin Klaus Kurt Larry Laura Lisa Lucía Luis Léa Manuel Manuela Marcel Margaret Maria Marie Marina Markus Martin Martina Mary María Mateo
Matthew Matthias Maurice Melissa Michael Michel Michelle Miguel Monika Monique Nancy Natalia Nathalie Nicholas Nicolas Nicole Nikolai Olga
Oliver Otto Pablo Patricia Patrick Paul Paula Pedro Peter Philip Philippe Pierre Rachel Rafael Ralf Raquel Raymond Rebecca Renate Richard
Robert Roberto Roger Ronald Ruth Sabine Samuel Sandra Sarah Scott Sebastian Sergei Sergio Sharon Simone Sophie Stefan Stefanie Stephanie
Stephen Steven Susan Susanne Svetlana Sylvie Tatiana Teresa Thierry Thomas Timothy Tobias Ursula Uwe Valérie Victoria Vladimir Walter
Werner William Wolfgang Yolanda Yves Álvaro Élodie Алексей Александр Анастасия Андрей Анна Борис Виктор Владимир Галина Дмитрий Екатерина
Елена Иван Игорь Ирина Мария Михаил Наталья Николай Ольга Павел Светлана Сергей Татьяна Юлия""".split()

#: Characters that may stand for one another, besides the same kinds in upper case.
KINDS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóú", "àèìòù", "äöü", "âêîôû", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"]

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
ADDRESS = rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?[0-9])"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
MONTH, DAY, YEAR = "(?:0?[1-9]|1[0-2])", "(?:0?[1-9]|[12][0-9]|3[01])", "[12][0-9]{3}"
# Where another group follows after the same separator, and is no time of day, the digits are no date but a longer number.
DATE = (rf"(?:{YEAR}(?<ymd>[-./ ]){MONTH}\k<ymd>{DAY}(?![0-9]|\k<ymd>[0-9]++(?!:))|"
        rf"(?:{DAY}(?<dmy>[-./ ]){MONTH}\k<dmy>|{MONTH}(?<mdy>[-./ ]){DAY}\k<mdy>){YEAR}(?![0-9]|(?:\k<dmy>|\k<mdy>)[0-9]++(?!:)))")
ACCOUNT = r"(?:[A-Z]{2}[0-9]{2}(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{12,30})"
# Numbers under +1 have ten more digits; no number runs on into an address.
DIGIT = rf"[ ().-]{{0,2}}(?!{ADDRESS}|{EMAIL})[0-9]"
PHONE = rf"(?:\+1(?:{DIGIT}){{10}}(?![0-9])|\+[0-9](?:{DIGIT}){{6,14}}|\(?(?!{ADDRESS})[0-9](?:{DIGIT}){{8,14}})"
# Lists of years, round numbers, decimals and amounts with a unit name nobody.
YEARS = r"(?:1[5-9]|20)[0-9]{2}(?:[ -](?:1[5-9]|20)[0-9]{2})+(?![ -]?[0-9])"
AMOUNT = r"(?!0[0-9]{2})[0-9]++[.,][0-9]++(?![ ().-]{0,2}[0-9])|[0-9]++(?<=00000)(?![ -][0-9])|[0-9]++ ?(?:bytes|bits|euros?|dollars?|years|words|tokens|people|times)\b"
NUMBER = f"(?<![0-9A-Za-z]|[0-9][.,])(?!{DATE}|{YEARS}|{AMOUNT})(?:{ACCOUNT}|{PHONE})(?![0-9A-Za-z])"
# Eight groups of hexadecimal digits, or fewer with one gap.
GROUP = "[0-9A-Fa-f]{1,4}"
ADDRESS6 = rf"(?<![0-9A-Za-z:])(?=[A-Fa-f:]*[0-9])(?:(?:{GROUP}:){{7}}{GROUP}|(?:{GROUP}:){{1,6}}(?::{GROUP}){{1,6}})(?![0-9A-Za-z:])"
ENTITY = f"{EMAIL}|{ADDRESS}|{ADDRESS6}|{NUMBER}"
NAME = r"\p{Lu}\p{L}+"
INTRODUCED = (rf"(?<!\p{{L}})(?:(?:(?iu:{'|'.join(CUES)}) )?+(?:(?:{'|'.join(TITLES)})\.? )++|(?iu:{'|'.join(CUES)}) )"
              rf"({NAME}(?:[ -]{NAME}){{0,2}})")


def _names(text: Column) -> Column:
    """The distinct words of people's names in ``text``."""
    introduced = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(INTRODUCED), F.lit(1)), lambda n: F.split(n, "[ -]")))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?<!\p{L})(\p{Lu}\p{Ll}++)(?!\p{L})"), F.lit(1)))
    # Places such as San Diego are named after people.
    places = F.regexp_extract_all(text, F.lit(r"(?<!\p{L})(?:San|Santa|Santo|Saint|Sankt|St\.?)[ -](\p{Lu}\p{Ll}+)"), F.lit(1))
    given = F.filter(words, lambda word: word.isin(GIVEN_NAMES) & ~F.array_contains(places, word))
    one = F.concat(F.lit("(?:"), F.array_join(given, "|"), F.lit(")[ -]"))
    family = F.when(F.size(given) > 0, F.regexp_extract_all(text, F.concat(F.lit(r"(?<!\p{L})(?:"), one, F.lit("){1,3}("), F.lit(NAME), F.lit(")")), F.lit(1)))
    return F.array_distinct(F.concat(introduced, given, F.coalesce(family, F.array().cast("array<string>"))))


def _amount(key: str, before: Column) -> Column:
    return F.conv(F.substring(F.sha2(F.concat(F.lit(key + "\0"), F.lower(before)), 256), 1, 12), 16, 10).cast("long")


def _moved(entity: Column, key: str) -> Column:
    """``entity`` with its letters and digits moved, but for an e-mail address's
    last label, a first digit after + and the final vowel of a name."""
    kinds = F.array(*[F.lit(k) for kind in KINDS for k in (kind, kind.upper())])
    end = F.when(F.contains(entity, F.lit("@")), F.length(entity) - F.length(F.substring_index(entity, ".", -1))).when(
        F.regexp_like(entity, F.lit(r"^\p{L}+[aeiouаеиоуыэюя]$")), F.length(entity) - 1).otherwise(F.length(entity))
    start = F.when(F.startswith(entity, F.lit("+")), 2).otherwise(0)

    def letter(old: Column, i: Column) -> Column:
        kind = F.get(F.filter(kinds, lambda k: F.contains(k, old)), F.lit(0))
        place = (F.instr(kind, old) - 1 + _amount(key, F.substring(entity, F.lit(1), i))) % F.length(kind) + 1
        return F.when((i < start) | (i >= end), old).otherwise(F.coalesce(F.substring(kind, place.cast("int"), F.lit(1)), old))

    return F.array_join(F.transform(F.split(entity, ""), letter), "")


def _check_sum(number: Column) -> Column:
    """Sum of digits in which every second one from the right counts double, as on payment cards."""
    digits = F.transform(F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), ""), lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(digits, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d))


def _same_check_sum(entity: Column, moved: Column) -> Column:
    """``moved`` with the last digit set so that a card number stays valid, or stays invalid."""
    last = F.pmod(F.right(moved, F.lit(1)).cast("int") + _check_sum(entity) - _check_sum(moved), F.lit(10))
    return F.when(F.regexp_like(entity, F.lit("^(?:[ -]?[0-9]){13,19}$")), F.concat(F.left(moved, F.length(moved) - 1), last.cast("string"))).otherwise(moved)


def _moved_address(entity: Column, key: str) -> Column:
    parts = F.split(entity, r"\.")
    return F.array_join(F.transform(parts, lambda part, i: (
        (part.cast("int") + _amount(key, F.array_join(F.slice(parts, F.lit(1), i), "."))) % 256).cast("string")), ".")


def _moved_address6(entity: Column, key: str) -> Column:
    """An IPv6 address with its hexadecimal digits moved; colons and lengths of groups stay."""
    digits = "0123456789abcdef"

    def digit(old: Column, i: Column) -> Column:
        place = (F.instr(F.lit(digits), F.lower(old)) - 1 + _amount(key, F.substring(entity, F.lit(1), i))) % 16 + 1
        new = F.substring(F.lit(digits), place.cast("int"), F.lit(1))
        return F.when(old == ":", old).when(F.regexp_like(entity, F.lit("[A-F]")), F.upper(new)).otherwise(new)

    return F.array_join(F.transform(F.split(entity, ""), digit), "")


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the entities in ``text`` replaced; null and empty texts stay.

    Rows are worked on alone, so repeated rows stay equal and an empty table
    stays empty.  ``key`` is secret: who knows it can undo the replacement.
    """
    names, found = fresh(docs.columns, "names", "found")
    named = F.size(names) > 0
    wanted = F.when(named, F.concat(F.lit(rf"{ENTITY}|(?<!\p{{L}})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))).otherwise(F.lit(ENTITY))
    # Most texts have no digit, @ or title and need no closer look.
    rows = docs.withColumn(names, _names(docs[text]))
    rows = rows.withColumn(found, F.when(named | F.regexp_like(rows[text], F.lit("[0-9@]|:[a-fA-F]")),
                                         F.regexp_extract_all(rows[text], F.concat(F.lit("("), wanted, F.lit(")")), F.lit(1))))
    moved = F.transform(found, lambda e: F.when(F.regexp_like(e, F.lit(f"^{ADDRESS}$")), _moved_address(e, key))
                        .when(F.regexp_like(e, F.lit(f"^{ADDRESS6}$")), _moved_address6(e, key)).otherwise(_moved(e, key)))
    pieces = F.zip_with(F.split(rows[text], wanted, -1), F.zip_with(found, moved, _same_check_sum), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return rows.withColumn(text, F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(rows[text])).drop(names, found)


def documents_without_personal_data(spark: SparkSession, root: str, key: str = "corpus") -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return replace_personal_data(read_table(spark, root, "documents"), key)
