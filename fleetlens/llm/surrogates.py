"""Replace personal data by keyed surrogates of the same type and format.

A surrogate comes from a permutation of all values of the same shape, chosen by a
secret key: a digit stays a digit, a vowel a vowel, a capital a capital. Two
originals therefore never get the same surrogate, and one original gets the same
surrogate in every document, without any table of the values seen. The
permutation has no fixed point, so no value stands for itself. Given names move
within the names of their script and gender.

A personal name is recognised where it stands in full: by a common given name, a
form of address, a phrase that introduces a person, or an e-mail address made of
it. All its words are then replaced wherever they stand in the document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.session import bound_batches

#: Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Maria Anna Sophie Emma Laura Julia Sarah Elena Carmen Isabel Lucia Claire Camille Charlotte Emily Olivia Hannah Katharina Monika Patricia Jennifer "
        "Elizabeth Susan Margaret Mary Linda Barbara Jessica Karen Nancy Lisa Betty Sandra Ashley Kimberly Donna Michelle Carol Amanda Melissa Deborah "
        "Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha Katherine Catherine Christine Helen Debra Rachel Carolyn "
        "Janet Heather Diane Julie Joyce Kelly Christina Joan Evelyn Judith Megan Alice Jane Lucy Ellen Ann Anne Marie Martha Teresa Theresa Sara Ana Marta "
        "Paula Pilar Rosario Dolores Teresita Inés Lucía María Sofía Raquel Beatriz Silvia Cristina Alejandra Gabriela Daniela Valentina Natalia Verónica "
        "Ángela Mónica Rocío Nuria Sabine Petra Susanne Claudia Heike Birgit Andrea Ursula Renate Ingrid Helga Gisela Brigitte Karin Kerstin Martina Silke Anja "
        "Katja Tanja Ulrike Angelika Gabriele Johanna Lena Lea Mia Hanna Greta Frieda Heidi Nathalie Isabelle Sylvie Françoise Monique Valérie Sandrine "
        "Véronique Céline Aurélie Élodie Chloé Manon Léa Inès Amélie Hélène Juliette Margaux Pauline Mathilde Giulia Chiara Francesca Federica Alessandra "
        "Giovanna Agnieszka Katarzyna Małgorzata Ewa Fatima Aisha Priya Yuki Olga Svetlana Tatiana Irina"
    ).split(),
    ("latin", "male"): (
        "Peter Thomas Michael David Daniel Carlos Miguel Antonio Javier Pierre Nicolas Antoine Julien James Robert William Richard Joseph Stefan Andreas "
        "Matthias Wolfgang Christopher Benjamin John Charles Matthew Anthony Mark Donald Steven Stephen Andrew Paul Joshua Kenneth Kevin Brian George Timothy "
        "Ronald Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Larry Justin Scott Brandon Frank Gregory Samuel Raymond Patrick Alexander Jack "
        "Dennis Jerry Tyler Aaron Henry Adam Nathan Douglas Zachary Kyle Walter Ethan Jeremy Harold Keith Roger Arthur Albert Simon Philip Oliver Harry Tom Tim "
        "Jim Bob Joe Mike Steve Fred José Juan Luis Francisco Manuel Pedro Jesús Alejandro Fernando Pablo Sergio Jorge Alberto Rafael Diego Raúl Enrique Ramón "
        "Vicente Andrés Álvaro Óscar Eduardo Roberto Ricardo Javi Hans Klaus Jürgen Günter Günther Dieter Manfred Uwe Bernd Horst Heinz Karl Otto Helmut "
        "Gerhard Werner Ralf Jörg Jens Sven Markus Christian Martin Tobias Florian Sebastian Felix Lukas Jonas Leon Maximilian Fritz Heinrich Friedrich Ludwig "
        "Johannes Johann Jean Jacques Philippe Alain Bernard François Gérard Laurent Christophe Frédéric Stéphane Sébastien Guillaume Mathieu Alexandre Olivier "
        "Éric Étienne Louis Hugo Lucas Théo Marcel Marco Giuseppe Giovanni Luca Matteo Francesco Alessandro Lorenzo Paolo Stefano Piotr Krzysztof Tomasz Paweł "
        "Mohammed Muhammad Ahmed Ali Omar Hassan Ibrahim Raj Hiroshi Ivan Sergei Dmitri Vladimir"
    ).split(),
    ("cyrillic", "female"): (
        "Анна Мария Елена Ольга Наталья Татьяна Ирина Екатерина Светлана Юлия Дарья Ксения Анастасия Виктория Полина Людмила Галина Валентина Нина Марина Вера "
        "Надежда София Алина Евгения"
    ).split(),
    ("cyrillic", "male"): (
        "Иван Алексей Дмитрий Сергей Андрей Михаил Николай Владимир Павел Виктор Александр Максим Евгений Юрий Олег Игорь Антон Никита Роман Борис Григорий "
        "Константин Василий Кирилл Пётр Илья Артём Денис"
    ).split(),
    ("greek", "female"): (
        "Μαρία Ελένη Κατερίνα Βασιλική Σοφία Αγγελική Γεωργία Δήμητρα Άννα Ιωάννα Χριστίνα Ειρήνη Παναγιώτα Δέσποινα Ευαγγελία Αναστασία"
    ).split(),
    ("greek", "male"): (
        "Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Βασίλης Χρήστος Αθανάσιος Γιάννης Ιωάννης Γεώργιος Κωνσταντίνος Νικόλαος Σπύρος Αλέξανδρος Ανδρέας Μιχάλης "
        "Πέτρος"
    ).split(),
}
#: Forms of address, after which a capitalised word is a family name.
TITLES = set(
    "Mr Mrs Ms Miss Dr Prof Professor Doctor Sir Herr Frau Doktor Señor Señora Sr Sra Don Doña Monsieur Madame Mme Mlle Docteur "
    "Господин Госпожа Κύριος Κυρία".split()
)
#: What a person's name follows.
INTRODUCTIONS = (
    "my name is", "written by", "regards,", "sincerely,", "mein name ist", "ich heiße", "grüßen", "me llamo", "mi nombre es",
    "je m'appelle", "je m’appelle", "mon nom est", "меня зовут", "με λένε",
)
#: What may stand between two words of a name.
JOINTS = {" ", "\u00a0", "-", *(f" {p} " for p in ("van", "von", "van der", "van den", "von der", "de", "de la", "de los", "del", "della", "di", "da", "dos", "du", "zu", "ten", "ter", "bin", "y"))}
#: Words that are capitalised in headings and at the start of sentences, but never names.
FUNCTION_WORDS = set(
    "the and of in on at to for from by with is are was were has had have will would can he she it we they you his her this that who all as or but not if when "
    "der die das und von mit ist war hat er sie es wir ihr im am zu für auf aus ein eine nicht aber oder wenn "
    "el los las y en con es fue ha un una por para que no pero se su le les et dans avec est a il elle nous vous au aux pour par une qui ne mais son sa "
    "и в на с из он она они мы это но не что как ο η το οι τα και με σε για από που δεν".split()
)
#: Characters that may stand for each other.
CLASSES = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
    "áéíóúàèùâêîôûäëïöü", "ÁÉÍÓÚÀÈÙÂÊÎÔÛÄËÏÖÜ",
]
PLACE = {c: (group, i) for group in CLASSES for i, c in enumerate(group)}
HEX = {c: (group, i) for group in ("0123456789abcdef", "0123456789ABCDEF") for i, c in enumerate(group)}

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
NUMBERS = re.compile(
    rf"(?P<ip>(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d))"
    r"|(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\.?\d)|(?<![\d.+-])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d.-])\d{3}-\d{3}-\d{4}(?![\d-]))"
    r"|(?P<account>(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w]|\.\d))"
    r"|(?P<secret>(?<!\w)[0-9a-fA-F]{32,}(?!\w))",
    re.ASCII,
)
DIGITS = re.compile("[0-9]+")
ASSIGNED = re.compile(r"(?:token|secret|passw(?:or)?d|api[_-]?key)[\"']? ?[=:] ?[\"']?([\w+/.-]{8,})", re.IGNORECASE | re.ASCII)
DOMAIN = re.compile(r"@(?=[A-Za-z0-9])([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})")
LOCAL = re.compile(r"[A-Za-z0-9._%+'-]*[A-Za-z0-9_%+-]$|[A-Za-z0-9]$")
CAPITALS = "".join(c for c in map(chr, range(0x530)) if c.isupper())
CAPITALISED = re.compile(rf"(?<!\w)(?:(?:[{CAPITALS}]['’])?[{CAPITALS}][^\W\d_]+|[{CAPITALS}](?=\.))(?![\d_])")
SCRIPT_NAMES = {name.lower(): (group, i) for group in GIVEN_NAMES.values() for i, name in enumerate(group)}


def name_places(text: str, mailboxes: set[str]) -> list[tuple[int, int, str]]:
    """Start, end and kind of each word of a personal name; ``mailboxes`` are the letters of the addresses' local parts."""
    runs: list[list[re.Match]] = []
    end, before = -1, ""
    for m in CAPITALISED.finditer(text):
        gap = text[end : m.start()] if 0 <= m.start() - end < 10 else ""
        if end >= 0 and (gap in JOINTS or gap == ". " and (before in TITLES or len(before) == 1)):
            runs[-1].append(m)
        else:
            runs.append([m])
        end, before = m.end(), m[0]

    names: set[str] = set()
    plain: set[str] | None = None
    for run in runs:
        start = run[0].start()
        # So many words are surely names; those after them only if the text does not use them as common words.
        sure = 2 if text[max(0, start - 24) : start].rstrip(" :\n").lower().endswith(INTRODUCTIONS) else 0
        named = sure > 0
        if len(run) == 1 and not named:
            continue
        words = [m[0].lower() for m in run]
        for i, (m, word) in enumerate(zip(run, words)):
            if mailboxes and i + 1 < len(run) and not mailboxes.isdisjoint((word + words[i + 1], word[0] + words[i + 1], words[i + 1] + word)):
                named, sure = True, 2
            if word in SCRIPT_NAMES:
                names.add(word)
                named, sure = True, max(1, sure - 1)
            elif m[0] in TITLES:
                named, sure = True, 2
            elif len(word) > 1 and named:
                if plain is None and sure < 1:
                    plain = {w.strip(".,;:!?()\"'") for w in text.split()}
                named = word not in FUNCTION_WORDS and (sure > 0 or word not in plain)
                if named:
                    names.add(word)
                    sure -= 1

    found = []
    for m in (m for run in runs for m in run) if names else ():
        word, end = m[0].lower(), m.end()
        if word not in names and word[-1] == "s" and word[:-1] in names:  # a genitive
            word, end = word[:-1], end - 1
        if word in names:
            found.append((m.start(), end, "given name" if word in SCRIPT_NAMES else "family name"))
    return found


class Replacer:
    """Surrogates under one key."""

    def __init__(self, key: bytes) -> None:
        self.key = hashlib.blake2b(key, digest_size=32).digest()
        self.surrogate = lru_cache(100_000)(self.surrogate)

    def stream(self, *parts: object) -> Iterator[int]:
        for i in range(1 << 30):
            block = hashlib.blake2b(repr((i, *parts)).encode(), key=self.key).digest()
            yield from (int.from_bytes(block[j : j + 4]) for j in range(0, 64, 4))

    def shuffle(self, digits: list[int], sizes: list[int], kind: str) -> list[int]:
        """A keyed permutation, without fixed points, of all digit strings with these bases.

        Halves are shifted by turns, each by a stream drawn from the other half;
        between the shifts and their reversal the string is counted up by one.
        """
        half = (len(digits) + 1) // 2
        digits, shape = [*digits], tuple(sizes)

        def turn(step: int, sign: int) -> None:
            here, other = (range(half), digits[half:]) if step % 2 else (range(half, len(digits)), digits[:half])
            for i, shift in zip(here, self.stream(kind, shape, step, tuple(other))):
                digits[i] = (digits[i] + sign * shift) % sizes[i]

        for step in range(6):
            turn(step, 1)
        for i in range(len(digits)):
            digits[i] = (digits[i] + 1) % sizes[i]
            if digits[i]:
                break
        for step in reversed(range(6)):
            turn(step, -1)
        return digits

    def characters(self, text: str, kind: str, classes: dict[str, tuple[str, int]] = PLACE) -> str:
        """Permute the characters that have a class; all others stay."""
        found = [(i, *classes[c]) for i, c in enumerate(text) if c in classes]
        if not found:
            return text
        out = list(text)
        for (i, group, _), digit in zip(found, self.shuffle([p for *_, p in found], [len(g) for _, g, _ in found], kind)):
            out[i] = group[digit]
        return "".join(out)

    def surrogate(self, kind: str, text: str) -> str:
        """The surrogate of one entity."""
        if kind == "ip":
            return ".".join(map(str, self.shuffle([int(x) for x in text.split(".")], [256] * 4, kind)))
        if kind == "secret":
            if len(text) < 32 or any(c not in HEX for c in text.lower()):
                return self.characters(text, kind)
            # All spellings of a hexadecimal secret have one surrogate, each letter in the case of its place.
            new = self.characters(text.lower(), kind, HEX)
            return new.upper() if text.isupper() else "".join(c.upper() if o.isupper() else c for o, c in zip(text, new))
        if kind == "phone":
            country = re.match(r"\+\d+(?=[ .(-])|", text)[0]
            return country + self.characters(text[len(country) :], kind)
        if kind == "account":
            # The check digit keeps its distance from the right one, so valid numbers stay valid.
            last = len(text) - 1
            body = text[0] + self.characters(text[1:last], kind)
            return body + str((int(text[last]) - check_digit(text[:last]) + check_digit(body)) % 10)
        if kind == "email":
            # Upper and lower case name the same mailbox.
            local, _, domain = text.rpartition("@")
            rest, _, top = domain.rpartition(".")
            parts = [self.characters(local.lower(), "local"), self.characters(rest.lower(), "domain")]
            cased = ["".join(c.upper() if o.isupper() else c for o, c in zip(*pair)) for pair in zip((local, rest), parts)]
            return f"{cased[0]}@{cased[1]}.{top}"
        if kind == "given name":
            group, i = SCRIPT_NAMES[text.lower()]
            order = sorted(range(len(group)), key=lambda j: hashlib.blake2b(group[j].encode(), key=self.key).digest())
            new = group[order[(order.index(i) + 1) % len(group)]]
            return new.upper() if text.isupper() else new
        return self.characters(text, "family name")

    def entities(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and kind of each entity, in order and without overlaps."""
        found, at = [], 0
        while digits := DIGITS.search(text, at):
            start = digits.start()
            while start > at and (text[start - 1].isalpha() or text[start - 1] in "+("):
                start -= 1
            m = next((m for i in range(start, digits.start() + 1) if (m := NUMBERS.match(text, i))), None)
            if m:
                found.append((m.start(), m.end(), m.lastgroup))
            at = m.end() if m else digits.end()
        found += [(*m.span(1), "secret") for m in ASSIGNED.finditer(text)] if "=" in text or ":" in text else []
        mailboxes = set()
        for m in DOMAIN.finditer(text) if "@" in text else ():
            local = LOCAL.search(text, max(0, m.start() - 64), m.start())
            if local:
                found.append((local.start(), m.end(), "email"))
                mailboxes.add("".join(c for c in local[0].lower() if c.isalpha()))
        found += name_places(text, mailboxes)
        found.sort(key=lambda e: (e[0], -e[1]))
        out: list[tuple[int, int, str]] = []
        for entity in found:
            if not out or entity[0] >= out[-1][1]:
                out.append(entity)
        return out

    def __call__(self, text: str) -> tuple[str, int]:
        """The text with surrogates, and the number of entities."""
        found, parts, at, seen = self.entities(text), [], 0, {}
        for start, end, kind in found:
            new, entity = self.surrogate(kind, text[start:end]), identity(kind, text[start:end])
            for _ in range(100):
                if seen.setdefault((kind, identity(kind, new)), entity) == entity:
                    break
                new = self.surrogate(kind, new)  # taken by another entity of the text: draw again
            parts += [text[at:start], new]
            at = end
        return "".join([*parts, text[at:]]), len(found)


def identity(kind: str, text: str) -> str:
    """The same for all spellings of one entity."""
    if kind == "ip":
        return ".".join(str(int(x)) for x in text.split("."))
    one_case = kind in ("email", "given name") or kind == "secret" and len(text) >= 32 and all(c in HEX for c in text.lower())
    return text.lower() if one_case else text


def check_digit(body: str) -> int:
    """The last digit that makes a payment card number valid."""
    digits = [int(c) for c in reversed(body) if c.isdigit()]
    return -sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace addresses, phone, account and card numbers, secrets and names in ``text``.

    Adds ``n_entities``, the number of replaced places; an existing column of
    that name is replaced. A null text stays null, with 0. All else in the text
    and in other columns is unchanged. The same ``key`` gives the same surrogates.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("n_entities")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_entities", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replacer = Replacer(key.encode())
        for batch in batches:
            at = batch.schema.get_field_index(text)
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                done = [(None, 0) if t is None else replacer(t) for t in part.column(at).to_pylist()]
                columns = part.columns
                columns[at] = pa.array([t for t, _ in done], columns[at].type)
                yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in done], pa.int64())], [*batch.schema.names, "n_entities"])

    return docs.mapInArrow(run, schema)


def surrogate_collisions(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Surrogates that stand for several entities anywhere in ``docs``, with their number: none, if all is well."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replacer = Replacer(key.encode())
        for batch in batches:
            pairs = {(kind, identity(kind, t[a:b])) for t in batch.column(0).to_pylist() if t for a, b, kind in replacer.entities(t)}
            rows = [(kind, value, replacer.surrogate(kind, value)) for kind, value in sorted(pairs)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(3)], ["kind", "value", "surrogate"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "kind string, value string, surrogate string").distinct()
    return found.groupBy("kind", "surrogate").agg(F.count("*").alias("originals")).where("originals > 1")
