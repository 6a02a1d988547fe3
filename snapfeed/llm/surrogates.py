"""Replace personal data and secrets by keyed surrogates.

Entities are found by patterns. Each gets one surrogate for the whole corpus,
so texts that named the same person or number still do. Names are found by a
title or a usual given name before them; where a text has named a person, each
later mention of one of these names is replaced too. A surrogate has the type, script, case and layout of the original, and names keep their gender.
It depends on a secret key. Surrogates that meet another surrogate or an
original are drawn again, and grow longer with that, until all are distinct. Everything is DataFrame
operations.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.session import ensure_checkpoint_dir

# Forms of address that announce a name, by gender, in Latin and Cyrillic script.
MALE = ["Mr", "Mister", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Господин", "господин"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra", "Госпожа", "госпожа"]
EITHER = ["Dr", "Prof"]

# Usual given names, which announce a family name without a title.
GIVEN_MALE = """
    James John Robert Michael William David Richard Thomas Charles Daniel Matthew Peter Paul George Henry Edward Hans Karl
    Klaus Stefan Jürgen Wolfgang Pierre Jean Jacques Luc Juan José Carlos Luis Miguel Javier Pedro
    Иван Сергей Алексей Дмитрий Михаил Николай Андрей Владимир Пётр""".split()
GIVEN_FEMALE = """
    Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emily Emma Alice Jane Anna Maria Laura Julia
    Ursula Monika Sabine Petra Claire Sophie Camille María Carmen Lucía Isabel Elena Ana Sofía
    Анна Мария Елена Ольга Татьяна Наталья Ирина Светлана Екатерина""".split()

# Patterns look at the next character first, since most places fail there.
_TITLE = rf"(?=[\p{{Lu}}г])(?<![\p{{L}}\p{{N}}])(?:{'|'.join(MALE + FEMALE + EITHER)})\.? "
_WORD = r"(?:\p{Lu}['’])?(?:\p{Lu}\p{Ll}++)++"
_NAME = rf"{_WORD}(?:-{_WORD})?"
_GIVEN = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:{'|'.join(GIVEN_MALE + GIVEN_FEMALE)}) "
_KEYWORD = r"(?i:password|passwd|secret|token|api[_ -]?key)[ ]?[=:][ ]?[\"']?"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9A-Za-z.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9A-Za-z]|\.[0-9])",
    "phone": "|".join([
        r"\+[0-9][0-9 ().-]{6,18}[0-9](?![0-9])", r"(?<![0-9A-Za-z])\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4}(?![0-9])",
        # 434-555-2368, 434.555.2368; 030 12345678, 06 12 34 56 78, but no dates; 8 (495) 123-45-67
        r"(?=[0-9])(?<![0-9A-Za-z.,-])[0-9]{3}(?:-[0-9]{3}-|\.[0-9]{3}\.)[0-9]{4}(?![0-9A-Za-z-]|\.[0-9])",
        r"(?=0)(?<![0-9A-Za-z.,/-])(?![0-9]{2}[ /-][0-9]{2}[ /-][0-9]{4})0[0-9]{1,4}[ /-][0-9](?:[ -]?[0-9]){6,8}(?![0-9A-Za-z]|[.,-][0-9])",
        r"(?=8)(?<![0-9A-Za-z])8 ?\([0-9]{3}\) ?[0-9]{3}-[0-9]{2}-[0-9]{2}(?![0-9])"]),
    "iban": r"(?=[A-Z]{2}[0-9]{2})(?<![0-9A-Za-z])(?=(?:[A-Z ]*[0-9]){10})[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "number": r"(?<![0-9A-Za-z.,])[0-9](?:[ -]?[0-9]){12,18}(?![0-9A-Za-z])|(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "secret": rf"(?<![0-9A-Za-z]){_KEYWORD}[^\s\"']{{6,}}+|(?<![0-9A-Za-z])[0-9a-f]{{32,}}+(?![0-9A-Za-z])",
    "name": rf"{_TITLE}{_NAME}(?: {_NAME})?|{_GIVEN}{_NAME}",
}
_ANY = "|".join(PATTERNS.values())
# Entities, and words that may mention a name again.
_ANY_OR_MENTION = rf"{_ANY}|(?<![\p{{L}}\p{{N}}]){_NAME}(?![\p{{L}}\p{{N}}@]| ?[=:])"
# What a cheap first look needs to find for any pattern to match.
_HINT = rf"[0-9@]|[=:]|{_TITLE}|{_GIVEN}"
_SYLLABLES = {"latin": "ba be do fa ga ki la le lo ma mi na no ra ri so".split(), "cyrillic": "ба бе до фа га ки ла ле ло ма ми на но ра ри со".split()}
_CYRILLIC = "абвгдежзийклмнопрстуфхцчшщъыьэюя"
_SAME_LENGTH = 3  # redraws before surrogates other than names grow


def _kind(entity: Column) -> Column:
    """The first pattern that matches the whole entity."""
    kind = F.lit("secret")
    for name in ("name", "number", "phone", "iban", "ip", "email"):
        kind = F.when(entity.rlike(rf"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _nibble(digest: Column, at: Column) -> Column:
    """A number from 0 to 255 taken from a hex digest of 128 digits."""
    pair = F.substr(digest, at % 63 * 2 + 1, F.lit(2))
    return F.conv(pair, 16, 10).cast("int")


def _same_layout(entity: Column, digest: Column, spaced: bool = False) -> Column:
    """Other digits and letters in the same places; signs stay.

    In ``spaced`` numbers a sign depends on its place among digits and letters, so
    that a number keeps one surrogate however it is spaced. Letters of scripts
    other than Latin and Cyrillic become Latin ones.
    """
    def other(char: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(entity, F.lit(1), i + 1), "[^0-9A-Za-z]", "")) if spaced else i + 1
        letter = F.chr(97 + _nibble(digest, before) % 26)
        cyrillic = F.substr(F.lit(_CYRILLIC), _nibble(digest, i + 1) % 32 + 1, F.lit(1))
        letter = F.when(char.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(letter)
        return (F.when(char.rlike("[0-9]"), (_nibble(digest, before) % 10).cast("string"))
                .when(char.rlike(r"\p{Lu}"), F.upper(letter)).when(char.rlike(r"[\p{L}\p{M}\p{N}]"), letter).otherwise(char))
    return F.array_join(F.transform(F.split(entity, ""), other), "")


def _new_name(word: Column, digest: Column, ending: Column, syllables: int) -> Column:
    """A name of so many syllables in the script of ``word``."""
    def built(script: str) -> Column:
        table = F.array(*map(F.lit, _SYLLABLES[script]))
        return F.concat(*(F.get(table, _nibble(digest, F.lit(k)) % 16) for k in range(syllables)))
    cyrillic = word.rlike(r"\p{IsCyrillic}")
    end = F.when(ending == "female", F.when(cyrillic, "на").otherwise("na")).when(ending == "male", F.when(cyrillic, "н").otherwise("n")).otherwise("")
    return F.initcap(F.concat(F.when(cyrillic, built("cyrillic")).otherwise(built("latin")), end))


def _surrogate(kind: Column, entity: Column, digest: Column, gender: Column, attempt: int) -> Column:
    """The surrogate of an entity. Later attempts have more characters to choose, so that free ones never run out."""
    more = max(0, attempt - _SAME_LENGTH)
    digits, letters = F.lit("0" * more), F.lit("a" * more)
    octets = F.concat_ws(".", *((_nibble(digest, F.lit(k)) % 254 + 1).cast("string") for k in range(4)))
    prefix = F.regexp_extract(entity, rf"^({_KEYWORD})", 1)
    value = F.substr(entity, F.length(prefix) + 1, F.length(entity))
    # A secret of signs alone would stay readable, so it gets letters.
    lettered = F.when(value.rlike(r"[\p{L}\p{N}]"), value).otherwise(F.regexp_replace(value, "(?s).", "a"))
    size = F.length(value) + more
    hexadecimal = F.array_join(F.transform(F.sequence(F.lit(0), F.floor(size / 128)), lambda k: F.sha2(F.concat_ws("|", digest, k.cast("string")), 512)), "")
    secret = F.concat(prefix, F.when(value.rlike("^[0-9a-f]++$"), F.substr(hexadecimal, F.lit(1), size))
                      .otherwise(_same_layout(F.concat(lettered, letters), digest)))
    top = F.regexp_extract(entity, r"(\.[A-Za-z0-9-]+)$", 1)
    email = F.concat(_same_layout(F.concat(F.substr(entity, F.lit(1), F.length(entity) - F.length(top)), letters), digest), top)
    return (F.when(kind == "email", email).when(kind == "ip", F.concat(octets, _same_layout(digits, digest))).when(kind == "secret", secret)
            .when(kind.isin("given", "family"), _new_name(entity, digest, gender, 4 + attempt))
            .otherwise(_same_layout(F.concat(entity, digits), digest, spaced=True)))


def _identity(kind: Column, entity: Column) -> Column:
    """What stays the same however an entity is written."""
    return (F.when(kind.isin("phone", "number"), F.regexp_replace(entity, "[^0-9]", ""))
            .when(kind == "iban", F.regexp_replace(entity, " ", "")).when(kind == "email", F.lower(entity))
            .when(kind == "secret", F.regexp_replace(entity, rf"^{_KEYWORD}", "")).otherwise(entity))


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct ``kind``, ``entity`` and ``gender``.

    Different entities get different surrogates, none of which is an entity
    of the corpus. Entities in conflict are drawn again; the one with the
    smallest identity keeps what it has.
    """
    left = entities.select("kind", "entity", "gender").distinct().withColumn("identity", _identity(F.col("kind"), F.col("entity"))).checkpoint()
    taken = left.select(F.col("identity").alias("surrogate_identity")).distinct()
    done = None
    attempt = 0
    while True:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(attempt)), "kind", "identity"), 512)
        drawn = (left.withColumn("digest", digest)
                 .withColumn("surrogate", _surrogate(F.col("kind"), F.col("entity"), F.col("digest"), F.col("gender"), attempt))
                 .withColumn("surrogate_identity", _identity(F.col("kind"), F.col("surrogate"))).drop("digest").checkpoint())
        first = drawn.groupBy("surrogate_identity").agg(F.min("identity").alias("owner"))
        free = first.join(taken, "surrogate_identity", "left_anti")
        # An identity keeps its surrogate only if every way to write it does.
        marked = drawn.join(free, "surrogate_identity", "left").withColumn("fine", F.coalesce(F.col("owner") == F.col("identity"), F.lit(False)))
        bad = marked.where("NOT fine").select("kind", "identity").distinct().checkpoint()
        kept = drawn.join(bad, ["kind", "identity"], "left_anti")
        done = kept if done is None else done.unionByName(kept)
        if bad.isEmpty():
            return done.select("kind", "entity", "gender", "surrogate")
        taken = taken.unionByName(kept.select("surrogate_identity")).distinct()
        left = drawn.join(bad, ["kind", "identity"], "left_semi").select(left.columns)
        attempt += 1


def _parts(found: Column) -> Column:
    """The parts of a match that are replaced: one entity, or a person's names."""
    def part(kind: Column, entity: Column, gender: Column) -> Column:
        return F.struct(kind.alias("kind"), entity.alias("entity"), gender.alias("gender"))
    kind, none = _kind(found), F.lit("")
    male, female = (found.rlike(rf"^(?:{'|'.join(x)})\.? ") for x in (MALE, FEMALE))
    names = F.split(F.regexp_replace(found, rf"^{_TITLE}", ""), " ")
    gender = (F.when(male | names[0].isin(GIVEN_MALE), "male").when(female | names[0].isin(GIVEN_FEMALE), "female").otherwise(""))
    return (F.when((kind == "name") & (F.size(names) == 2), F.array(part(F.lit("given"), names[0], gender), part(F.lit("family"), F.get(names, F.lit(1)), none)))
            .when(kind == "name", F.array(part(F.lit("family"), names[0], none))).otherwise(F.array(part(kind, found, none))))


def replace_entities(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with surrogates: the id, ``n_replaced`` and the text."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    replaced = _replace(rows, key)
    return replaced.select(F.col("row.id").alias(id_col), "n_replaced", F.col("text").alias(text_col))


def replace_in_place(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The same rows and columns with surrogates in ``text_col``."""
    rows = docs.withColumnRenamed(text_col, "text") if text_col != "text" else docs
    replaced = _replace(rows, key)
    return replaced.select(*(F.col("text" if x == text_col else f"row.`{x}`").alias(x) for x in docs.columns))


def _replace(docs: DataFrame, key: str) -> DataFrame:
    """``row`` (all columns but ``text``), ``n_replaced`` and the new ``text``.

    Gives a row for each row, also where ids repeat or are null. Texts without
    entities stay as they are, null texts stay null. With the same ``key`` and
    corpus the surrogates are the same again.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.col("text")
    found = F.when(text.rlike(_HINT), F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)))
    rest = F.struct(*(F.col(f"`{x}`") for x in docs.columns if x != "text"))
    docs = (docs.select(rest.alias("row"), text.cast("string").alias("text"))
            .withColumn("found", F.coalesce(found, F.array().cast("array<string>"))))
    with_any = docs.where(F.size("found") > 0).withColumn("key", F.sha2(text.cast("binary"), 256)).checkpoint()

    matches = with_any.select("key", F.explode(F.array_distinct("found")).alias("match")).distinct()
    parts = matches.select("match").distinct().select("match", F.posexplode(_parts(F.col("match"))).alias("place", "part")).select("match", "place", "part.*").checkpoint()
    drawn = draw_surrogates(parts, key)
    title = F.when(_kind(F.col("match")) == "name", F.regexp_extract("match", rf"^({_TITLE})", 1)).otherwise("")
    parts = parts.join(drawn, ["kind", "entity", "gender"]).checkpoint()
    replaced = (parts.groupBy("match").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("s"))
                .select("match", F.concat(title, F.array_join("s.surrogate", " ")).alias("surrogate")))
    # A name may be mentioned again without what announced it.
    mentions = parts.where(F.col("kind").isin("given", "family")).select("match", F.col("entity").alias("mention"), "surrogate")
    put_for = (replaced.select("match", F.col("match").alias("span"), "surrogate")
               .unionByName(mentions.withColumnRenamed("mention", "span")))
    maps = (matches.join(put_for, "match").groupBy("key", "span").agg(F.min("surrogate").alias("surrogate"))
            .groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("span", "surrogate"))).alias("map")))

    between = F.split("text", _ANY_OR_MENTION, -1)
    put = F.concat(between[0], F.array_join(F.zip_with("spans", F.slice(between, 2, F.size("spans")), lambda m, rest: F.concat(F.coalesce(F.col("map")[m], m), rest)), ""))
    changed = (with_any.join(maps, "key").withColumn("spans", F.regexp_extract_all("text", F.lit(_ANY_OR_MENTION), F.lit(0)))
               .select("row", F.size(F.filter("spans", lambda m: F.col("map")[m].isNotNull())).cast("long").alias("n_replaced"), put.alias("text")))
    same = docs.where(F.size("found") == 0).select("row", F.lit(0).cast("long").alias("n_replaced"), "text")
    return changed.unionByName(same)


def session_key(spark: SparkSession) -> str:
    """The secret key in ``spark.snapfeed.surrogates.key``, or a new one that nobody knows."""
    return spark.conf.get("spark.snapfeed.surrogates.key", None) or secrets.token_hex(32)


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets."""
    return replace_entities(spark.read.parquet(f"{folder}/documents.parquet"), session_key(spark))
