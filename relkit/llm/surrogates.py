"""Personal data and secrets in texts, replaced by surrogates of the same type.

Detected are e-mail, IPv4 and IPv6 addresses, phone, card, bank account (IBAN) and social security
numbers, access keys, passwords and tokens, and names after a title. A surrogate depends on a key, the
entity's kind and its canonical value (case and separators aside) only:

* **Coreference**: one entity gets one surrogate in every document and every spelling;
  the surrogate takes on the spelling's separators and case.
* **Type**: digits stay digits and letters letters of their script (Latin ones for scripts not
  listed here); card and account numbers pass their check digits, addresses are valid, names follow
  the title's gender, e-mail and IPv6 go to reserved ranges. Values of symbols alone become letters.
* **Distinctness**: the surrogates of all entities are compared with each other and with all
  originals. One that collides is derived anew with a higher attempt number, until none does.
  Names, e-mail addresses, secrets and phone numbers grow with that number, so they never run out.

Only DataFrame operations are used. A text is split at its entities, so nothing else in it
changes and no surrogate is replaced again. Texts without entities are never shuffled; texts
with some are joined to their own surrogates by a hash of the text.

Defined cases: a null text stays null, repeated rows and null ids get results like others. A first
name after a title without gender has a surrogate of its own. Han and kana names end after four
characters, as no space ends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relkit.sources.snapshots import SnapshotStore, checkpointed

TITLES = {
    "m": ["Mr", "Mister", "Herr", "Monsieur", "Señor", "Господин"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа"],
    "any": ["Dr", "Doctor", "Prof", "Professor", "Доктор"],
}
#: In capitals, these need their full stop: "MS. LI" is a person, "MS Office" is not.
ABBREVIATED = ["Mr", "Mrs", "Ms", "Dr", "Prof"]
ALL_TITLES = sum(TITLES.values(), [])
CAPITALS = [t.upper() for t in ALL_TITLES if t not in ABBREVIATED]
TITLE = r"(?<!\p{L})(?:(?:" + "|".join(ALL_TITLES + CAPITALS) + r")\.? |(?:" + "|".join(t.upper() for t in ABBREVIATED) + r")\. )"
ASSIGNMENT = r"(?<!\p{L})(?i:password|passwd|secret|token|api_key) ?[=:] ?[\"']?"
EMAIL = r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[\p{L}\d-][\p{L}\d.-]*\.\p{L}{2,}"
IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{4}(?!\d)|\+\d{8,15}(?!\d)"
SECRET = r"(?<![\p{L}\d])(?:AKIA[0-9A-Z]{16}|[0-9a-f]{32,64})(?![\p{L}\d])"
IPV6 = r"(?<![\p{L}\d:.])(?=[0-9A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\d:])"
IBAN = r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])"
#: One part of a name: capitalised, or in a script without capitals.
PART = r"(?:\p{Lu}[\p{L}\p{M}'-]+|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]{1,4}|(?![\p{IsHan}\p{IsHiragana}\p{IsKatakana}])\p{Lo}[\p{L}\p{M}'-]*)"
NAME = TITLE + PART + "(?: " + PART + ")?"
#: All entities; where two could start at one place, the first listed wins.
ENTITY = "|".join([ASSIGNMENT + r"[^\s\"']{6,}", EMAIL, IBAN, IPV6, IP, SSN, CARD, PHONE, SECRET, NAME])

#: Kinds of entities that are parts of names.
PERSON = ("m", "f", "any", "last")

SYLLABLES = {
    "latin": ("bdfgklmnprstv", "aeiou", {"m": "ad el in or us".split(), "f": "a ea ina ora elle".split(), "any": "e i is".split(), "last": "berg er man sen ton well".split()}),
    "cyrillic": ("бвгдклмнпрст", "аеиоу", {"m": "ан ей ин ор ил".split(), "f": "а ина ора ия ея".split(), "any": "и е".split(), "last": "енко ов ский ук".split()}),
}

#: Letters that stand in for those of a script; the last entry serves all others.
ALPHABETS = {
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшщэюя", r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي", r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsHan}": "天地人山水火木金土日月石田竹花草春夏秋冬東西南北", r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてとなにぬねの",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテトナニヌネノ", r"\p{IsHangul}": "가나다라마바사아자차카타파하고노도로모보소오조초",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}


def _pick(options, number: Column) -> Column:
    """One of the options by number."""
    return F.element_at(F.array(*map(F.lit, options)), (number % len(options) + 1).cast("int"))


def entity_parts(match: Column) -> Column:
    """The parts of one match: text that stays (``keep``), then an entity's ``kind`` and ``value``."""
    def part(keep, kind, value):
        return F.struct(keep.alias("keep"), kind.alias("kind"), value.alias("value"))

    title = F.regexp_extract(match, "^" + TITLE, 0)
    names = F.split(F.substr(match, F.length(title) + 1), " ")
    bare = F.upper(F.regexp_replace(title, r"\.? $", ""))
    gender = F.lit("any")
    for name in ("m", "f"):
        gender = F.when(bare.isin([t.upper() for t in TITLES[name]]), F.lit(name)).otherwise(gender)
    last = part(F.when(F.size(names) > 1, F.lit(" ")).otherwise(title), F.lit("last"), F.element_at(names, -1))
    first = part(title, gender, F.element_at(names, 1))
    prefix = F.regexp_extract(match, "^" + ASSIGNMENT, 0)
    rest = F.substr(match, F.length(prefix) + 1)
    kind = F.lit("secret")
    for name, pattern in (("phone", PHONE), ("card", CARD), ("ssn", SSN), ("ip", IP), ("ipv6", IPV6), ("iban", IBAN), ("email", EMAIL)):
        kind = F.when((prefix == "") & match.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    return F.when(title == "", F.array(part(prefix, kind, rest))).when(F.size(names) > 1, F.array(first, last)).otherwise(F.array(last))


def canonical(kind: Column, value: Column) -> Column:
    """The value without what its spellings may vary in."""
    digits = F.regexp_replace(value, r"[^\d]", "")
    return (
        F.when(kind.isin("phone", "card", "ssn"), digits).when(kind == "secret", value)
        .when(kind == "iban", F.replace(value, F.lit(" "), F.lit(""))).otherwise(F.lower(value))
    )


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """A keyed stand-in for a canonical value."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string")), 512)

    def number(i):
        at = F.pmod(i if isinstance(i, Column) else F.lit(i), F.lit(42)) * 3 + 1
        return F.conv(F.substr(digest, at.cast("int"), F.lit(3)), 16, 10).cast("int")

    hexadecimal = value.rlike("^[0-9a-f]+$")

    def letter(c, i):
        n = number(i)
        new = (
            F.when(c.rlike(r"^\p{Nd}$"), (n % 10).cast("string"))
            .when(c.rlike("^[a-z]$"), F.when(hexadecimal, _pick("abcdef", n)).otherwise(_pick("abcdefghijklmnopqrstuvwxyz", n)))
            .when(c.rlike("^[A-Z]$"), _pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", n)).when(~c.rlike(r"^\p{L}$"), c)
        )
        for script, letters in ALPHABETS.items():
            new = new.when(c.rlike(f"^{script}$"), F.when(c.rlike(r"^\p{Lu}$"), _pick(letters.upper(), n)).otherwise(_pick(letters, n)))
        return new

    def mapped(text):
        readable = F.when(text.rlike(r"[\p{L}\p{Nd}]"), text).otherwise(F.repeat(F.lit("x"), F.length(text)))
        return F.array_join(F.transform(F.split(readable, ""), letter), "")

    fixed = F.when(value.startswith("AKIA"), F.lit(4)).when(kind == "iban", F.lit(2)).when(kind.isin("card", "phone"), F.lit(1)).otherwise(F.lit(0))
    # names of scripts without syllables here grow by a letter with each attempt
    source = F.when(kind.isin(*PERSON), F.concat(value, F.repeat(F.substr(value, F.lit(1), F.lit(1)), attempt))).otherwise(value)
    plain = F.concat(F.substr(value, F.lit(1), fixed), F.substr(mapped(source), fixed + 1))
    n = F.length(plain)
    doubled = F.transform(
        F.split(F.substr(plain, F.lit(1), n - 1), ""),
        lambda c, i: F.when((n - 1 - i) % 2 == 1, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")),
    )
    check = F.pmod(-F.aggregate(doubled, F.lit(0), lambda s, x: s + x), F.lit(10))
    card = F.concat(F.substr(plain, F.lit(1), n - 1), check.cast("string"))
    country, account = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5))
    rest = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0),
        lambda r, c: F.when(c.rlike("[A-Z]"), (r * 100 + F.ascii(c) - 55) % 97).otherwise((r * 10 + F.ascii(c) - 48) % 97),
    )
    iban = F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), account)
    ipv6 = F.concat_ws(":", F.lit("2001:db8"), *[F.substr(digest, F.lit(4 * i + 1), F.lit(4)) for i in range(6)])
    more = F.substr(digest, F.lit(1), attempt * 6)
    # a format of few digits is left only when several attempts within it have failed
    phone = F.concat(plain, F.substr(F.translate(digest, "abcdef", "012345"), F.lit(1), F.greatest(attempt - 4, F.lit(0))))
    email = F.concat(mapped(F.split_part(value, F.lit("@"), F.lit(1))), more, F.lit("@example."), _pick(["com", "org", "net"], number(40)))
    ip = F.concat_ws(".", *[(number(i) % 254 + 1).cast("string") for i in range(4)])

    def name(script):
        consonants, vowels, endings = SYLLABLES[script]
        ending = F.lit("")
        for k, options in endings.items():
            ending = F.when(kind == k, _pick(options, number(5))).otherwise(ending)
        syllables = F.transform(F.sequence(F.lit(1), attempt), lambda k: F.concat(_pick(vowels, number(4 + 2 * k)), _pick(consonants, number(5 + 2 * k))))
        return F.concat(_pick(consonants, number(1)), _pick(vowels, number(2)), _pick(consonants, number(3)),
                        F.when(attempt > 0, F.array_join(syllables, "")).otherwise(F.lit("")), ending)

    person = F.when(value.rlike(r"\p{IsCyrillic}"), name("cyrillic")).when(value.rlike(r"\p{IsLatin}"), name("latin")).otherwise(plain)
    return (
        F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "ipv6", ipv6).when(kind == "iban", iban)
        .when(kind == "card", card).when(kind.isin(*PERSON), person).when(kind == "phone", phone)
        .when(kind == "secret", F.concat(plain, more)).otherwise(plain)
    )


def in_format(kind: Column, value: Column, new: Column) -> Column:
    """The surrogate with the separators and the case of one spelling."""
    digits = F.array_join(
        F.transform(F.split(value, ""), lambda c, i: F.when(
            c.rlike(r"^\d$"), F.substr(new, F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), r"[^\d]", "")), F.lit(1))
        ).otherwise(c)), "")
    shouted = (value == F.upper(value)) & (value != F.lower(value))
    cased = F.when(kind == "secret", new).when(shouted, F.upper(new)).when(kind.isin(*PERSON), F.initcap(new)).otherwise(new)
    longer = F.substr(new, F.length(F.regexp_replace(value, r"[^\d]", "")) + 1)
    spaced = F.array_join(
        F.transform(F.split(value, ""), lambda c, i: F.when(c == " ", c).otherwise(
            F.substr(new, F.length(F.replace(F.substr(value, F.lit(1), i + 1), F.lit(" "), F.lit(""))), F.lit(1)))), "")
    return F.when(kind.isin("phone", "card", "ssn"), F.concat(digits, longer)).when(kind == "iban", spaced).otherwise(cased)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each distinct ``(kind, canon)`` a surrogate that no other entity has or was."""
    now = checkpointed(entities.select("kind", "canon", F.lit(0).alias("attempt"), surrogate(F.col("kind"), F.col("canon"), F.lit(0), key).alias("new")))
    while True:
        shared = now.groupBy("kind", "new").agg(F.min("canon").alias("first"), F.count("*").alias("n")).where("n > 1").select("kind", "new", "first")
        taken = now.select("kind", F.col("canon").alias("new"), F.lit(True).alias("taken"))
        clash = checkpointed(
            now.join(shared, ["kind", "new"], "left").join(taken, ["kind", "new"], "left")
            .where("taken or canon != first").select("kind", "canon")
        )
        if not clash.limit(1).count():
            return now.select("kind", "canon", "new")
        again = now.join(clash.withColumn("clash", F.lit(1)), ["kind", "canon"], "left")
        attempt = F.col("attempt") + F.coalesce("clash", F.lit(0))
        new = F.when(F.col("clash").isNull(), F.col("new")).otherwise(surrogate(F.col("kind"), F.col("canon"), attempt, key))
        now = checkpointed(again.select("kind", "canon", attempt.alias("attempt"), new.alias("new")))


def replace_personal_data(docs: DataFrame, key: str, out_dir: str | None = None) -> DataFrame:
    """``docs(doc_id, text)`` with surrogates for personal data.

    Returns ``doc_id``, the new ``text`` and ``n_entities``. The same ``key`` gives the same
    surrogates where no collision intervenes; keep it secret.
    """
    store = SnapshotStore(docs.sparkSession, "surrogates", out_dir)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pattern = F.lit(ENTITY)
    # most texts lack every character, title or key that an entity needs, which is cheap to see
    may_have = F.col("text").rlike("[0-9@=:]|AKIA|[a-f]{32}")
    for title in ALL_TITLES + [t.upper() for t in ALL_TITLES]:
        may_have = may_have | F.contains("text", F.lit(title))
    has_any = F.coalesce(may_have & F.col("text").rlike(ENTITY), F.lit(False))
    found = store.write(
        docs.where(has_any).select(
            "doc_id", F.xxhash64("text").alias("at"), F.split("text", ENTITY, -1).alias("between"),
            F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), entity_parts).alias("matches"),
        ),
        "found",
    )
    parts = found.select("at", F.explode(F.flatten("matches")).alias("part"))
    named = parts.select("at", F.col("part.kind").alias("kind"), canonical(F.col("part.kind"), F.col("part.value")).alias("canon")).distinct()
    assigned = assign_surrogates(named.select("kind", "canon").distinct(), key)
    own = named.join(assigned, ["kind", "canon"]).groupBy("at").agg(
        F.map_from_entries(F.collect_set(F.struct(F.concat_ws("|", "kind", "canon"), "new"))).alias("new")
    )

    def rewritten(part):
        entry = F.element_at(F.col("new"), F.concat_ws("|", part.kind, canonical(part.kind, part.value)))
        return F.concat(part.keep, in_format(part.kind, part.value, entry))

    texts = F.transform("matches", lambda parts: F.array_join(F.transform(parts, rewritten), ""))
    pieces = F.transform(F.arrays_zip(F.col("between"), texts.alias("texts")), lambda p: F.concat(p["between"], F.coalesce(p["texts"], F.lit(""))))
    changed = found.join(own, "at").select("doc_id", F.array_join(pieces, "").alias("text"), F.size("matches").cast("long").alias("n_entities"))
    return docs.where(~has_any).select("doc_id", "text", F.lit(0).cast("long").alias("n_entities")).union(changed)
