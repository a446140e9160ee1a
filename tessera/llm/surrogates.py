"""Replace personal data by made-up values of the same kind and format.

E-mail and IP addresses, phone, card, account and social security numbers, passwords, secret keys
and titled names are found in whole texts. Each gets a surrogate drawn from a keyed hash, so the
same entity has the same surrogate in every document and nobody without the key can link them.
Surrogates keep what readers and parsers rely on: the layout of numbers, valid check digits, the
script of a name and the gender its title implies. Addresses and numbers use ranges that are
never assigned where such ranges exist.

Names are recognised after a title. From then on they count as names in the whole document, so
that "Mr. John Smith ... Smith said" names one made-up person throughout.

Different entities must keep different surrogates, and no surrogate may be a real entity of the
corpus. A table of all distinct entities is checked for both, and those that clash draw again.
Each new draw has more values to choose from; after a few, the surrogate may outgrow the format,
so the search ends for any number of entities.

Only DataFrame expressions are used. A frequent entity is counted once per document and merged
before the check.

Nulls and odd rows: a null text stays null; repeated rows are treated alike; all other columns are
kept. A name that no title introduces in its own document stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.expressions import let
from tessera.llm.tables import read, written

HE, SHE = r"(?:Mr\.?|Herr|Monsieur|Señor|господин)", r"(?:Mrs\.?|Ms\.?|Miss|Frau|Madame|Señora|госпожа)"
BOTH = r"(?:Dr\.?|Doctor|Prof\.?|Professor|доктор|профессор)"
TITLE = rf"(?:{HE}|{SHE}|{BOTH})"
WORD = r"\p{Lu}\p{L}{0,30}(?:[-'’]\p{Lu}\p{L}{0,30}){0,2}"
NAME = rf"(?!{TITLE}(?!\p{{L}})){WORD}"
GAP = r"[ \xA0]"
EARLIER = rf"(?:\p{{Lu}}[\p{{L}}.'’-]{{1,20}}{GAP})?"
PASSWORD, TOKEN = r"(?i:pass(?:word|wd|phrase)|pwd)", r"(?i:token|secret|(?:api|access)[_ -]?key)"
HEX = "[0-9A-Fa-f]{1,4}"


def _after(label: str) -> str:
    """Look back at ``label``, a colon or equals sign, and quotes."""
    return rf"(?<={label}[\"']?\s{{0,2}}[=:]\s{{0,2}}[\"']?)"


def _first_name(title: str) -> str:
    return rf"(?=\p{{Lu}})(?<=\s)(?<=\b{title}\s){NAME}(?={GAP}{WORD})"


#: One group for each kind, each with a cheap test before any long look back. A first name stands
#: between a title and another name. A value after a word like "token" needs a digit or 12 characters.
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})*\.\p{L}{2,24}\b",
    "secret": rf"(?=AKIA)\bAKIA[0-9A-Z]{{16}}\b|(?<=[=:\s\"'])(?<=[=:][\s\"']{{0,3}})(?:{_after(PASSWORD)}|{_after(TOKEN)}(?=[^\s\"']{{0,199}}\d|[^\s\"']{{12}}))"
              r"[^\s\"'<>,;=:][^\s\"'<>,;]{2,198}[^\s\"'<>,;.]",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "ip6": rf"(?<![\w:.])(?={HEX}:)(?=[A-Fa-f:]{{0,39}}\d)(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}})(?![\w:])",
    "iban": r"(?=[A-Z]{2}\d)\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<!\d)[3-6]\d{3}(?:[ -]?\d{4}){3}(?!\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w(])\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}(?!\d)",
    "he": _first_name(HE),
    "she": _first_name(SHE),
    "either": _first_name(BOTH),
    "family": rf"(?=\p{{Lu}})(?<=\s)(?<=\b{TITLE}\s{EARLIER}{EARLIER}){NAME}",
}
NAMES = ("he", "she", "either", "family")
#: What every text with an entity of these kinds has, so that most texts skip the long patterns.
HINTS = {
    ("email",): "@",
    ("secret",): rf"AKIA|[=:](?<=(?:{PASSWORD}|{TOKEN})[\"']?\s{{0,2}}[=:])",
    ("ip",): r"\d\.\d{1,3}\.\d",
    ("ip6",): r"[0-9A-Fa-f]:[0-9A-Fa-f]{0,4}:",
    ("iban",): r"[A-Z]{2}\d\d",
    ("card", "ssn", "phone"): r"\d{3}|\+\d",
    NAMES: rf"(?=[MHSFDPгдп]){TITLE}\s",
}
#: A capitalised word, which may repeat a name found elsewhere in the text.
MENTION = rf"(?<![\p{{L}}\p{{N}}_]){WORD}"
#: First names for surrogates, by gender and script, and endings for those that must be made up.
FIRST_NAMES = {
    ("he", False): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leon", "Marco", "Oscar"],
    ("she", False): ["Alma", "Bella", "Clara", "Diana", "Emma", "Flora", "Helena", "Irma", "Julia", "Laura", "Maria", "Olga"],
    ("either", False): ["Alex", "Andrea", "Charlie", "Kim", "Noa", "Robin", "Sascha", "Toni"],
    ("he", True): ["Адам", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Максим", "Олег", "Пётр"],
    ("she", True): ["Алла", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    ("either", True): ["Валя", "Женя", "Паша", "Саша", "Слава", "Шура"],
}
ENDINGS = {("he", False): "ard", ("she", False): "ina", ("either", False): "i", ("he", True): "слав", ("she", True): "ина", ("either", True): "я"}
SYLLABLES = {False: ["ba", "den", "fo", "gar", "hol", "ka", "lin", "mor", "ne", "ram", "sil", "to", "ver", "wes", "yan", "zel"],
             True: ["ба", "вен", "го", "дар", "жел", "ка", "лин", "мор", "не", "рам", "сил", "то", "фер", "хол", "чан", "шел"]}
#: Draws that keep the format. Later ones may be longer than the entity they replace.
FORMATTED_DRAWS = 8


def _draw(seed: Column, place, among: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(place) if isinstance(place, int) else place), F.lit(among)).cast("int")


def _refill(text: Column, seed: Column) -> Column:
    """The text with every digit and ASCII letter replaced by another of its class."""
    def one(c: Column, i: Column) -> Column:
        letter = lambda first: F.char(_draw(seed, i, 26) + ord(first))
        return F.when(c.rlike("[0-9]"), _draw(seed, i, 10).cast("string")).when(c.rlike("[a-z]"), letter("a")).when(c.rlike("[A-Z]"), letter("A")).when(c.rlike(r"\p{L}"), letter("a")).otherwise(c)
    return F.concat_ws("", F.transform(F.split(text, ""), one))


def _with_check_digit(number: Column) -> Column:
    """``number`` with its last digit set so that the card checksum holds."""
    digits = F.reverse(F.split(F.substring(number, 1, 15), ""))
    value = lambda c, i: let(c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1), lambda v: F.when(v > 9, v - 9).otherwise(v))
    total = F.aggregate(F.transform(digits, value), F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, 1, 15), F.pmod(-total, F.lit(10)).cast("string"))


def _with_account_check(number: Column) -> Column:
    """An account number with its third and fourth character set so that its checksum is 1 modulo 97."""
    digits = F.split(F.concat(F.substring(number, 5, 40), F.substring(number, 1, 2), F.lit("00")), "")
    value = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.transform(digits, value), F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.concat(F.substring(number, 1, 2), F.lpad((98 - rest).cast("string"), 2, "0"), F.substring(number, 5, 40))


def canonical(kind: Column, text: Column) -> Column:
    """What two spellings of one entity have in common."""
    return (F.when(kind.isin("card", "phone", "ssn"), F.regexp_replace(text, r"\D", ""))
            .when(kind == "iban", F.regexp_replace(text, " ", ""))
            .when(kind.isin("email", "ip6", *NAMES), F.lower(text)).otherwise(text))


def surrogate(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The made-up value for a canonical entity; another ``attempt`` gives another value."""
    def drawn(seed: Column) -> Column:
        cyrillic = entity.rlike(r"\p{IsCyrillic}")
        pick = lambda names, i: F.get(F.array(*map(F.lit, names)), _draw(seed, i, len(names)))
        syllables = lambda n, script: F.initcap(F.concat_ws("", F.transform(F.sequence(F.lit(1), n + attempt), lambda i: pick(SYLLABLES[script], i))))
        in_script = lambda name: F.when(cyrillic, name(True)).otherwise(name(False))
        first = lambda who: in_script(lambda script: F.when(attempt == 0, pick(FIRST_NAMES[who, script], 0)).otherwise(
            F.concat(syllables(F.lit(1), script), F.lit(ENDINGS[who, script]))))
        octets = [(_draw(seed, 0, 15) + 240).cast("string"), *[_draw(seed, i, 256).cast("string") for i in (1, 2, 3)]]
        address = F.concat_ws(":", F.lit("2001:db8"), *[F.lower(F.hex(_draw(seed, i, 65536))) for i in range(6)])
        longer = F.concat_ws("", F.transform(F.sequence(F.lit(FORMATTED_DRAWS), F.greatest(attempt, F.lit(FORMATTED_DRAWS))),
                                             lambda i: F.when(i > FORMATTED_DRAWS, _draw(seed, i + 1000, 10).cast("string"))))
        return (F.when(kind == "email", F.concat(_refill(F.substring_index(entity, "@", 1), seed), F.lit("@mail"), _draw(seed, -1, 100000).cast("string"), longer, F.lit(".example")))
                .when((kind == "ip") & (attempt <= FORMATTED_DRAWS), F.concat_ws(".", *octets)).when(kind.isin("ip", "ip6"), address)
                .when(kind == "card", let(F.concat(F.substring(entity, 1, 1), _refill(F.substring(entity, 2, 15), seed)), _with_check_digit))
                .when(kind == "iban", let(F.concat(F.substring(entity, 1, 4), _refill(F.substring(entity, 5, 40), seed)), _with_account_check))
                .when(kind == "ssn", F.concat(F.lit("9"), _refill(F.substring(entity, 2, 8), seed), longer))
                .when(kind == "phone", F.concat(F.substring(entity, 1, 1), _refill(F.substring(entity, 2, 30), seed), longer))
                .when(kind == "he", first("he")).when(kind == "she", first("she")).when(kind == "either", first("either"))
                .when(kind == "family", in_script(lambda script: syllables(F.lit(3), script))).otherwise(F.concat(_refill(entity, seed), longer)))
    return let(F.sha2(F.concat_ws("\x1f", F.lit(key), kind, entity, attempt.cast("string")), 256), drawn)


def _laid_out(kind: Column, text: Column, new: Column) -> Column:
    """Characters of ``new`` in the layout of ``text``; upper case where the name was in capitals."""
    slots = lambda t: F.length(F.regexp_replace(t, "[^0-9A-Z]", ""))
    filled = F.concat_ws("", F.transform(F.split(text, ""), lambda c, i: F.when(
        c.rlike("[0-9A-Z]"), F.substr(new, slots(F.substr(text, F.lit(1), i + 1)), F.lit(1))).otherwise(c)), F.substr(new, slots(text) + 1))
    return (F.when(kind.isin("card", "phone", "ssn", "iban"), filled)
            .when(kind.isin(*NAMES) & (F.length(text) > 1) & (text == F.upper(text)), F.upper(new)).otherwise(new))


def _pattern(text: Column) -> Column:
    """The patterns of all kinds that ``text`` may hold, one group for each kind; null if there are none."""
    place = {kind: i for i, kinds in enumerate(HINTS) for kind in kinds}

    def chosen(hinted: Column) -> Column:
        groups = [F.when(hinted[place[kind]], F.lit(f"({pattern})")).otherwise(F.lit("((?!))")) for kind, pattern in KINDS.items()]
        return F.when(F.array_contains(hinted, True), F.concat_ws("|", *groups))
    return let(F.array(*[text.rlike(hint) for hint in HINTS.values()]), chosen)


def found_entities(text: Column) -> Column:
    """All entities of a text in order, as (kind, text, entity); null if there are none."""
    def with_kinds(found: Column, pattern: Column) -> Column:
        groups = F.array(*[F.regexp_extract_all(text, pattern, F.lit(i + 1)) for i in range(len(KINDS))])
        kind = lambda g, i: reduce(lambda rest, n: F.when(F.get(g[n], i) != "", F.lit(list(KINDS)[n])).otherwise(rest),
                                   reversed(range(len(KINDS))), F.lit("secret"))
        named = let(groups, lambda g: F.transform(found, lambda m, i: F.struct(kind(g, i).alias("kind"), m.alias("text"))))
        return F.transform(named, lambda e: F.struct(e["kind"].alias("kind"), e["text"].alias("text"), canonical(e["kind"], e["text"]).alias("entity")))
    return let(_pattern(text), lambda pattern: let(F.regexp_extract_all(text, pattern, F.lit(0)),
                                                   lambda found: F.when(F.size(found) > 0, with_kinds(found, pattern))))


def _clashes(entities: DataFrame, key: str) -> DataFrame:
    """``kind, entity, attempt`` of the entities that must not use their first draw.

    All kinds of names share one pool: a made-up first name is nobody's real family name either.
    """
    pool = F.when(F.col("kind").isin(*NAMES), "name").otherwise(F.col("kind"))
    unique = entities.withColumn("pool", pool).withColumn("attempt", F.lit(0))
    who = F.struct("kind", "entity")
    while True:
        drawn = written(unique.withColumn("new", let(
            surrogate(F.col("kind"), F.col("entity"), F.col("attempt"), key), lambda new: canonical(F.col("kind"), new))), "surrogates")
        first = drawn.groupBy("pool", "new").agg(F.min(F.struct("attempt", who.alias("who"))).alias("first"), F.count("*").alias("n"))
        real = drawn.select("pool", F.col("entity").alias("new"), F.lit(True).alias("real")).distinct()
        bad = (first.join(real, ["pool", "new"], "left").where("n > 1 or real")
               .select("pool", "new", F.when(F.col("real").isNull(), F.col("first.who")).alias("owner")))
        bad = written(drawn.join(bad, ["pool", "new"]).where(~who.eqNullSafe(F.col("owner"))).select("kind", "entity"), "clashes")
        if bad.isEmpty():
            return written(drawn.where("attempt > 0").select("kind", "entity", "attempt"), "clashes")
        unique = drawn.drop("new").join(bad.withColumn("again", F.lit(1)), ["kind", "entity"], "left").select(
            "kind", "entity", "pool", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def _with_mentions(text: Column, names: Column) -> Column:
    """``text`` with every capitalised word that is one of ``names`` (entity, new) replaced."""
    def replaced(word: Column) -> Column:
        new = F.get(names["new"], (F.array_position(names["entity"], F.lower(word)) - 1).cast("int"))
        return F.coalesce(let(new, lambda n: F.when((F.length(word) > 1) & (word == F.upper(word)), F.upper(n)).otherwise(n)), word, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(MENTION), F.lit(0))
    return let(words, lambda w: F.concat_ws("", F.transform(F.split(text, MENTION, -1), lambda part, i: F.concat(part, replaced(F.get(w, i))))))


def replace_entities(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in the text, and the number of entities found in ``n_entities``.

    Names that return without a title are replaced too, but not counted.
    """
    entities = found_entities(F.col(text_col))
    seen = docs.select(F.col(id_col).alias("_id"), F.explode(entities).alias("e")).select("_id", "e.kind", "e.entity").distinct()
    seen = written(seen, "entities")
    redrawn = _clashes(seen.select("kind", "entity").distinct(), key)
    name = F.concat_ws("\x1f", "kind", "entity")
    special = written(seen.join(redrawn, ["kind", "entity"]).groupBy("_id").agg(
        F.map_from_entries(F.collect_list(F.struct(name, "attempt"))).alias("_again")), "redrawn")

    def new_text(found: Column) -> Column:
        def value(e: Column) -> Column:
            attempt = F.coalesce(F.try_element_at(F.col("_again"), F.concat_ws("\x1f", e["kind"], e["entity"])), F.lit(0))
            return surrogate(e["kind"], e["entity"], attempt, key)
        named = F.array_distinct(F.transform(F.filter(found, lambda e: e["kind"].isin(*NAMES)), lambda e: F.struct(e["kind"].alias("kind"), e["entity"].alias("entity"))))
        names = F.transform(named, lambda e: F.struct(e["entity"].alias("entity"), value(e).alias("new")))
        between = lambda part, known: F.when(F.size(known) > 0, _with_mentions(part, known)).otherwise(part)
        parts = F.split(F.col(text_col), _pattern(F.col(text_col)), -1)
        return let(names, lambda known: let(parts, lambda p: F.concat_ws("", between(p[0], known), F.transform(
            found, lambda e, i: F.concat(let(value(e), lambda new: _laid_out(e["kind"], e["text"], new)), between(F.get(p, i + 1), known))))))

    joined = docs.join(special, docs[id_col] == special["_id"], "left").drop("_id")
    changed = let(entities, lambda found: F.struct(
        F.when(found.isNull(), F.col(text_col)).otherwise(new_text(found)).alias("text"), F.coalesce(F.size(found), F.lit(0)).alias("n")))
    return joined.withColumn("_new", changed).withColumn(text_col, F.col("_new.text")).withColumn(
        "n_entities", F.greatest(F.col("_new.n"), F.lit(0))).drop("_new", "_again")


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str = "change-me") -> DataFrame:
    """All documents with personal data replaced; pass your own secret ``key``."""
    return replace_entities(read(spark, tables_dir, "documents").select("doc_id", "text"), key)
