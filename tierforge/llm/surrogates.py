"""Replacing personal data by surrogates of the same kind.

Every e-mail address, phone number, card number, network address and name gets a
replacement derived from a secret key: the same entity has the same surrogate in
all documents, and its form stays (digits for digits, letters for letters, card
numbers with a valid check digit, names of the same gender and script).

Two entities must not share a surrogate, and a surrogate must not be another
entity of the corpus. All different entities are therefore drawn up in a table,
and those that collide draw again until none do. Everything is built-in
DataFrame functions.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.llm.text import free_name
from tierforge.session import scratch_path

# Common given names by script and gender; found only before a capitalised surname.
GIVEN_NAMES = {
    ("latin", "f"): tuple("""
        Emily Jessica Jennifer Elizabeth Margaret Sophie Charlotte Isabelle Katharina Susanne Carmen Lucía Mary
        Patricia Linda Barbara Susan Sarah Karen Lisa Nancy Betty Sandra Ashley Kimberly Donna Michelle Carol
        Amanda Melissa Deborah Stephanie Rebecca Sharon Laura Cynthia Dorothy Amy Kathleen Angela Shirley Emma
        Brenda Pamela Nicole Anna Samantha Katherine Christine Debra Rachel Carolyn Janet Maria Olivia Heather
        Helen Catherine Diane Julie Victoria Joyce Lauren Kelly Christina Ruth Joan Virginia Judith Evelyn Hannah
        Andrea Megan Cheryl Jacqueline Madison Teresa Abigail Sophia Martha Sara Gloria Janice Kathryn Ann
        Isabella Judy Julia Amber Alice Denise Danielle Marilyn Beverly Theresa Diana Natalie Brittany Marie Kayla
        Alexis Lori Jane Anne Claire Camille Élodie Chloé Léa Manon Juliette Hélène Nathalie Sylvie Valérie
        Sandrine Céline Aurélie Françoise Monique Brigitte Ursula Petra Sabine Monika Renate Ingrid Heike Anja
        Claudia Birgit Gisela Helga Greta Lena Leonie Johanna Ana Isabel Pilar Dolores Rosa Elena Marta Paula
        Cristina Beatriz Raquel Rocío Inés Sofía Valentina Camila Gabriela Daniela Fernanda Giulia Chiara
        Francesca Fatima Aisha Layla Priya Ananya Mei Yuki Sakura Ingeborg Astrid Freya Agnieszka Katarzyna Zofia
        Lucy Ellen Nora Eleanor Zoe Fiona Louise Molly
        """.split()),
    ("latin", "m"): tuple("""
        Michael William Richard Christopher Matthew Philippe François Nicolas Wolfgang Stefan Javier Alejandro
        James Robert John David Joseph Thomas Charles Daniel Anthony Mark Donald Steven Andrew Paul Joshua Kenneth
        Kevin Brian Timothy Ronald George Jason Edward Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen
        Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Frank Raymond Jack Dennis Jerry Tyler
        Aaron Jose José Adam Nathan Henry Zachary Douglas Peter Kyle Noah Ethan Jeremy Walter Keith Roger Terry
        Austin Sean Gerald Carl Harold Dylan Arthur Lawrence Jordan Jesse Bryan Billy Bruce Gabriel Joe Logan Alan
        Juan Albert Willie Elijah Wayne Randy Vincent Mason Roy Ralph Bobby Russell Bradley Philip Eugene Jean
        Pierre Michel Jacques Bernard Alain Laurent Olivier Julien Antoine Guillaume Mathieu Thierry Hans Klaus
        Jürgen Günter Dieter Uwe Werner Helmut Heinz Andreas Matthias Markus Tobias Florian Lukas Felix Jonas Karl
        Fritz Antonio Manuel Francisco Carlos Jesús Miguel Pedro Luis Ángel Rafael Fernando Sergio Pablo Jorge
        Alberto Diego Álvaro Raúl Enrique Ramón Andrés Marco Giuseppe Giovanni Luca Matteo Mohammed Muhammad Ahmed
        Ali Omar Hassan Ibrahim Raj Arjun Wei Hiroshi Kenji Lars Erik Björn Sven Piotr Krzysztof Tomasz Simon
        Oliver Harry Oscar Liam Lucas Martin Ian Neil Hugo
        """.split()),
    ("cyrillic", "f"): tuple("""
        Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Людмила Галина Юлия Анастасия Надежда Вера
        Дарья Ксения Марина Валентина Нина Алина Полина Виктория София
        """.split()),
    ("cyrillic", "m"): tuple("""
        Иван Сергей Дмитрий Алексей Николай Владимир Александр Андрей Михаил Евгений Павел Виктор Юрий Олег Игорь
        Максим Антон Роман Константин Василий Борис Григорий Пётр Артём
        """.split()),
}
# Syllables that surrogate surnames are made of.
SYLLABLES = {
    "latin": ("bar", "den", "fol", "gar", "hel", "kin", "lan", "mor", "nel", "pas", "ric", "sten", "tal", "ver",
              "wil", "zan"),
    "cyrillic": ("бар", "вол", "гор", "дан", "зор", "кал", "лен", "мир", "нов", "пет", "рог", "сав", "тар", "фил",
                 "хар", "яр"),
}


def _one_of(words: list[str]) -> str:
    """A pattern for the words that looks at each letter once, however many words there are."""
    rest: dict[str, list[str]] = {}
    for word in words:
        if word:
            rest.setdefault(word[0], []).append(word[1:])
    ways = "|".join(first + _one_of(tails) for first, tails in rest.items())
    return f"(?:{ways}){'?' if '' in words else ''}" if ways else ""


_GIVEN = _one_of([n for names in GIVEN_NAMES.values() for n in names])
# After the given name perhaps an initial; surnames such as Norton, O'Neil, McLean and Smith-Jones.
# Repeated parts give nothing back, so that a name of any length is matched without recursion.
_PART = r"\p{Lu}\p{Ll}++"
_NAMES = (rf"{_GIVEN} (?:\p{{Lu}}\. )?\p{{Lu}}(?:\p{{Ll}}++|['’]{_PART})(?:{_PART})*+"
          rf"(?:-(?:{_PART})++(?!\p{{L}}))*+")
# Attempts in which a surrogate has the very form of its entity.
FORM_ATTEMPTS = 4
# Card numbers of other lengths than 16 digits count only with a valid check digit.
_OTHER_CARD = (r"(?:[3-6]\d{12,14}|[3-6]\d{16,18}|[3-6]\d{3}[ -]\d{6}[ -]\d{4,5}"
               r"|[3-6]\d{3}(?:[ -]\d{4}){2}[ -]\d{1,3}|[3-6]\d{3}(?:[ -]\d{4}){3}[ -]\d{1,3})")
_PHONES = (
    # With a country code; the first group may be a single digit.
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?(?:\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\d(?:[ .-]?\d{2,4}){2,5})",
    # National: three, three and four digits; a leading 0 and 9 to 12 digits that are no date; a leading 8.
    r"(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"(?!\d\d[./-]\d\d[./-]\d{4})\(?0(?=(?:[ ./()-]{0,2}\d){8,11}(?![ ./-]?\d))\d{1,4}\)?(?:[ ./-]?\d{2,8}){1,5}",
    r"8[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]\d\d[ -]\d\d",
)
# Kind -> pattern of a whole entity; the first that fits an entity names its kind.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,}",
    "ip": r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)",
    "card": rf"\d{{4}}([ -]?)\d{{4}}\1\d{{4}}\1\d{{4}}|{_OTHER_CARD}",
    "phone": "|".join(_PHONES),
    "name": _NAMES,
}
_ANY = (rf"(?<![\w.%+-]){KINDS['email']}|(?<![\w.]){KINDS['ip']}(?![\w]|\.\d)"
        rf"|(?<!\w)\d{{4}}(?:\d{{12}}| \d{{4}} \d{{4}} \d{{4}}|-\d{{4}}-\d{{4}}-\d{{4}})(?!\w)"
        rf"|(?<!\w){_PHONES[0]}(?!\w)|(?<![\w.+-])(?:{'|'.join(_PHONES[1:])})(?![\w-])"
        rf"|(?<![\w.-]){_OTHER_CARD}(?![\w-])|(?<!\p{{L}})(?:{_NAMES})(?!\p{{L}})")
# A cheap sign that a text may hold an entity.
_HINT = rf"@|\d[ ./-]\d|\d{{4}}|\+\d|(?<!\p{{L}}){_GIVEN} \p{{Lu}}"


def _digest(key: str, entity: Column, attempt: Column) -> Column:
    """64 hexadecimal digits that only the holder of the key can derive."""
    inner = F.sha2(F.concat(F.lit(f"{key}|"), attempt.cast("string"), F.lit("|"), entity), 256)
    return F.sha2(F.concat(F.lit(f"{key}|"), inner), 256)


def _number(digest: Column, place: Column | int, below: int) -> Column:
    """A number under ``below`` from four digits of the digest."""
    at = place if isinstance(place, Column) else F.lit(place)
    return (F.conv(F.substring(digest, F.pmod(at * 3, F.lit(60)) + 1, F.lit(4)), 16, 10).cast("int")
            % below)


def _reshaped(text: Column, digest: Column) -> Column:
    """Every letter and digit replaced by another of its class; other characters stay."""
    def other(c: Column, i: Column) -> Column:
        n = _number(digest, i, 260)
        lower = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), n % 26 + 1, F.lit(1))
        return (F.when(c.rlike("[0-9]"), (n % 10).cast("string"))
                .when(c.rlike("[a-z]"), lower).when(c.rlike("[A-Z]"), F.upper(lower)).otherwise(c))
    return F.array_join(F.transform(F.split(text, ""), other), "")


def _with_check_digit(card: Column) -> Column:
    """The card number with its last digit set so that the weighted sum ends in 0."""
    digits = F.reverse(F.regexp_replace(F.substring(card, F.lit(1), F.char_length(card) - 1), "[^0-9]", ""))

    def weighed(c: Column, i: Column) -> Column:
        n = c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(n > 9, n - 9).otherwise(n)
    total = F.aggregate(F.transform(F.split(digits, ""), weighed), F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(card, F.lit(1), F.char_length(card) - 1),
                    F.pmod(10 - total % 10, F.lit(10)).cast("string"))


def _named(entity: Column, digest: Column, attempt: Column) -> Column:
    """A given name of the same script and gender and a made-up surname; longer on later attempts."""
    given = F.substring_index(entity, " ", 1)
    out = F.lit(None).cast("string")
    for (script, _), names in GIVEN_NAMES.items():
        first = F.element_at(F.array(*map(F.lit, names)), _number(digest, 0, len(names)) + 1)
        surname = F.initcap(F.array_join(_syllables(script, digest, attempt), ""))
        out = F.when(given.isin(*names), F.concat_ws(" ", first, surname)).otherwise(out)
    return out


def _syllables(script: str, digest: Column, attempt: Column) -> Column:
    parts = F.array(*map(F.lit, SYLLABLES[script]))
    return F.transform(F.sequence(F.lit(1), 3 + attempt),
                       lambda i: F.element_at(parts, _number(digest, i, len(SYLLABLES[script])) + 1))


def surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The replacement that an entity draws at an attempt.

    Short forms may have more entities than values. After FORM_ATTEMPTS, addresses
    and phone numbers therefore get longer with each attempt.
    """
    digest = _digest(key, entity, attempt)
    more = F.substring(digest, F.lit(41), F.greatest(attempt - FORM_ATTEMPTS + 1, F.lit(0)))
    letters, digits = F.translate(more, "0123456789", "ghijklmnop"), F.translate(more, "abcdef", "012345")
    reshaped = _reshaped(entity, digest)
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)),
                                      lambda i: (_number(digest, i, 254) + 1).cast("string")), ".")
    ending = F.substring_index(entity, ".", -1)
    country = F.regexp_extract(entity, r"^(?:\+\d{1,3}|\(?0)?", 0)
    return (F.when(kind == "email", F.concat(
                letters, F.substring(reshaped, F.lit(1), F.char_length(entity) - F.char_length(ending)), ending))
            .when(kind == "ip", octets)
            .when(kind == "card", _with_check_digit(reshaped))
            .when(kind == "phone", F.concat(country, F.substring(
                reshaped, F.char_length(country) + 1, F.char_length(entity)), digits))
            .otherwise(_named(entity, digest, attempt)))


def _kind(entity: Column) -> Column:
    out = F.lit("name")
    for kind in reversed([k for k in KINDS if k != "name"]):
        out = F.when(entity.rlike(f"^(?:{KINDS[kind]})$"), kind).otherwise(out)
    return out


def _counts(entity: Column) -> Column:
    """False for digits that only look like a card number."""
    return F.when(entity.rlike(f"^{_OTHER_CARD}$"), _with_check_digit(entity) == entity).otherwise(True)


def _stored(df: DataFrame, label: str) -> DataFrame:
    at = scratch_path(df.sparkSession, label)
    df.write.parquet(at)
    return df.sparkSession.read.parquet(at)


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(entity, kind, surrogate) for the different values of the column entity.

    In each round, entities without a surrogate draw one. A draw counts if no
    entity of the corpus has that value, no earlier round gave it away, and no
    entity that sorts first drew it too. Few are left after the first round.
    """
    open_ = _stored(entities.select("entity").distinct().withColumn("kind", _kind(F.col("entity"))), "entities")
    taken, done, attempt = open_.select(F.col("entity").alias("value")), None, 0
    while True:
        drawn = open_.withColumn("surrogate", surrogate(F.col("kind"), F.col("entity"), F.lit(attempt), key))
        first = Window.partitionBy("surrogate").orderBy("entity")
        drawn = _stored(drawn.withColumn("turn", F.row_number().over(first))
                        .join(taken.select(F.col("value").alias("surrogate"), F.lit(True).alias("used")).distinct(),
                              "surrogate", "left")
                        .withColumn("free", F.col("used").isNull() & (F.col("turn") == 1)), "surrogates")
        given = drawn.where("free").select("entity", "kind", "surrogate")
        done = given if done is None else done.union(given)
        open_ = drawn.where("not free").select("entity", "kind")
        if open_.isEmpty():
            return done
        taken = taken.union(given.select(F.col("surrogate").alias("value")))
        attempt += 1


def with_surrogates(documents: DataFrame, key: str, name: str) -> DataFrame:
    """``documents`` with surrogates in column text, and a column ``name``: entities replaced.

    A person's surname alone, anywhere in the text, becomes that of the surrogate;
    it is not counted. A null text stays null and has none. Copies and repeated rows change alike:
    new texts are looked up by a hash of the old one.
    """
    text_key, made = free_name(documents, "text_key"), free_name(documents, "made")
    text = F.col("text")
    hits = F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))
    found = _stored(documents.where(text.rlike(_HINT)).select(F.sha2("text", 256).alias("found_key"), hits.alias("entities"),
                                                F.split("text", _ANY, -1).alias("gaps"))
                    .where(F.size("entities") > 0).dropDuplicates(["found_key"]), "entity-texts")
    listed = found.select("found_key", F.posexplode("entities").alias("place", "entity"))
    table = surrogates(listed.where(_counts(F.col("entity"))), key)
    replaced = (listed.join(table, "entity", "left").groupBy("found_key")
                .agg(F.count("surrogate").alias("n_new"), F.sort_array(F.collect_list(F.struct(
                    "place", F.coalesce("surrogate", "entity").alias("surrogate"), "entity", "kind"))).alias("new"))
                .withColumn("people", F.filter("new", lambda e: e.kind == "name"))
                .withColumn("surnames", F.transform("people", lambda e: F.substring_index(e.entity, " ", -1)))
                .withColumn("new_surnames", F.transform("people", lambda e: F.substring_index(e.surrogate, " ", -1))))

    def renamed(word: Column) -> Column:
        at = F.array_position("surnames", word).cast("int") - 1
        return F.coalesce(F.get("new_surnames", at), word)

    def with_new_surnames(gap: Column) -> Column:
        words = F.split(gap, r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})", -1)
        return F.when(F.size("people") > 0, F.array_join(F.transform(words, renamed), "")).otherwise(gap)
    # A text is its gaps with an entity after each but the last.
    joined = F.array_join(F.transform("gaps", lambda gap, i: F.concat(
        with_new_surnames(gap), F.coalesce(F.get("new", i).surrogate, F.lit("")))), "")
    changed = _stored(found.join(replaced, "found_key").select(
        "found_key", joined.alias("new_text"), F.col("n_new").cast("int").alias("replaced")), "entity-replaced")
    changed = changed.select(F.col("found_key").alias(text_key), F.struct("new_text", "replaced").alias(made))
    return (documents.withColumn(text_key, F.sha2("text", 256)).join(changed, text_key, "left")
            .withColumn("text", F.coalesce(f"{made}.new_text", "text"))
            .withColumn(name, F.coalesce(f"{made}.replaced", F.lit(0))).drop(text_key, made))


def surrogates_of_documents(spark: SparkSession, src_dir: str, key: str | None = None) -> DataFrame:
    """Every document's text with surrogates for personal data, and how many there are.

    Without ``key`` it is taken from the environment variable SURROGATE_KEY or, if that is
    not set, drawn for this run alone: its surrogates then differ from those of other runs.
    """
    key = key or os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    documents = spark.read.parquet(f"{src_dir}/documents.parquet").select("doc_id", "text")
    return with_surrogates(documents, key, "n_replaced")
